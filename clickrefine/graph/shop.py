"""Build and analyse user, product and category graphs from silver events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrefine.functions.events import has_session, has_user, is_action
from clickrefine.graph.communities import find_communities
from clickrefine.graph.components import connected_components
from clickrefine.graph.walks import compute_absorption_probabilities, compute_page_rank
from clickrefine.operators.joins import lookup
from clickrefine.scratch import stage


def count_view_transitions(events: DataFrame, max_distance: int = 1) -> DataFrame:
    """Count how often (`weight`) `target` is viewed at most `max_distance` views after `source` in a session.

    The target is null past the end of a session, so every viewed product appears as a source.
    """
    session_window = Window.partitionBy("user_session").orderBy(
        "event_time", "product_id"
    )
    next_products = F.array(
        *(
            F.lead("product_id", offset + 1).over(session_window)
            for offset in range(max_distance)
        )
    )
    return (
        events.filter(is_action("view") & has_session())
        .select(F.col("product_id").alias("source"), next_products.alias("ahead"))
        .select("source", F.explode("ahead").alias("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def filter_product_transitions(transitions: DataFrame) -> DataFrame:
    """Filter the output of `count_view_transitions` to transitions between different products."""
    return transitions.filter(F.col("source") != F.col("target"))


def user_groups(events: DataFrame) -> DataFrame:
    """Group identified users connected by shared sessions, and return each with their group's minimum ID and size."""
    session_users = stage(
        events.filter(has_user()).select("user_session", "user_id").distinct()
    ).rows
    # Linking each user to the session's minimum user ID gives the same components as linking all pairs.
    min_user_id = F.min("user_id").over(Window.partitionBy("user_session"))
    edges = (
        session_users.filter(has_session())
        .select("user_id", min_user_id)
        .toDF("a", "b")
    )
    components = stage(connected_components(edges))
    groups = components.rows.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_users = lookup(
        components.rows, components.bounding(groups, factor=2), ["component"]
    ).withColumnRenamed("node", "user_id")
    return (
        session_users.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .select(
            "user_id", F.coalesce("group_id", "user_id").alias("group_id"), "group_size"
        )
        .fillna({"group_size": 1})
    )


def central_products(events: DataFrame) -> DataFrame:
    """Compute each viewed product's weighted in-degree and PageRank in the view transition graph."""
    transitions = stage(count_view_transitions(events)).rows
    edges = filter_product_transitions(transitions)
    in_weights = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return (
        compute_page_rank(transitions.select(F.col("source").alias("node")), edges)
        .join(in_weights, "node", "left")
        .select(
            F.col("node").alias("product_id"),
            F.zeroifnull("in_weight").alias("in_weight"),
            "score",
        )
    )


def browsing_communities(events: DataFrame) -> DataFrame:
    """Detect product communities in the view transition graph, labelling each with its minimum product ID."""
    assignments = stage(
        find_communities(
            filter_product_transitions(count_view_transitions(events)).toDF(
                "a", "b", "weight"
            )
        )
    )
    community_ids = assignments.rows.groupBy("community").agg(
        F.min("node").alias("community_id")
    )
    labelled_nodes = lookup(
        assignments.rows, assignments.bounding(community_ids), ["community"]
    )
    return labelled_nodes.select(
        F.col("node").alias("product_id"),
        F.col("degree").alias("link_weight"),
        "community_id",
    )


def purchase_chances(events: DataFrame) -> DataFrame:
    """Compute the probability of an eventual purchase from each category, modelling sessions as a Markov chain.

    Transitions within a category only delay absorption, so they are excluded from the chain.
    """
    transitions = stage(_count_category_transitions(events)).rows
    totals = stage(
        transitions.groupBy("node").agg(
            F.sum("count").alias("moves"),
            F.expr("sum(if(next_node <=> node, 0, count)) AS exits"),
            F.expr("sum(if(buys, count, 0)) AS purchases"),
        )
    )
    cross_category_transitions = lookup(
        transitions.filter(F.col("next_node") != F.col("node")), totals, ["node"]
    )
    probabilities = compute_absorption_probabilities(
        states=totals.rows.select(
            "node", (F.col("purchases") / F.col("exits")).alias("value")
        ),
        steps=cross_category_transitions.withColumn(
            "chance", F.col("count") / F.col("exits")
        ),
    )
    return totals.rows.join(probabilities, "node").select(
        F.col("node").alias("category_id"),
        "moves",
        F.col("chance").alias("purchase_chance"),
    )


def _count_category_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from views before a session's first purchase to a category, a purchase or the session end."""
    session_window = Window.partitionBy("user_session").orderBy(
        "event_time", "is_purchase", "category_id"
    )
    viewed_category = F.when(~F.col("is_purchase"), F.col("category_id"))
    return (
        events.filter(has_session() & is_action("view", "purchase"))
        .withColumn("is_purchase", is_action("purchase"))
        .select(
            F.col("category_id").alias("node"),
            F.lead(viewed_category).over(session_window).alias("next_node"),
            F.lead("is_purchase", default=False).over(session_window).alias("buys"),
            F.max("is_purchase").over(session_window).alias("has_bought"),
        )
        .filter(~F.col("has_bought"))
        .groupBy("node", "next_node", "buys")
        .count()
    )
