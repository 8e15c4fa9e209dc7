"""Top-N recommendations of products that a user has not interacted with."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.functions.events import has_user, is_action
from clickrefine.graph.shop import filter_product_transitions, count_view_transitions
from clickrefine.operators.joins import lookup
from clickrefine.operators.multiset import numbered_copies
from clickrefine.operators.ranking import (
    number_by_frequency,
    tiebreak_order,
    top_per_group,
)
from clickrefine.scratch import Staged, stage

ACTION_WEIGHTS = {"view": 1.0, "cart": 3.0, "purchase": 5.0}
HALF_LIFE_DAYS = 14
POPULARITY_WEIGHT = 10.0

# Links per page. A product's links are joined as arrays so that weak links can be pruned before any shuffle.
PAGE_LINKS = 64
# A user's candidates are split into one partition per this many products in the user's history.
PRODUCTS_PER_PART = 10_000


def recommend(events: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Return the top `count` unseen products for each user, based on the events before `cutoff`.

    A product's score is the maximum of its popularity score and its link scores. A link score is the user's
    interest in a source product times the candidate's share of that product's view transitions.

    The result is exact even though most links are pruned. Each candidate list is sorted by score, so its first
    `depth` entries (`count` plus the number of products the user has seen) include `count` unseen products that
    no later entry can outrank. Two such lists, the popular products and the links of the best source product, give
    an initial top-N. Its last entry sets the threshold that any other link must reach to be shuffled.
    """
    history = events.filter(has_user() & (F.col("event_date") < cutoff))
    weight = F.coalesce(
        *(F.when(is_action(name), value) for name, value in ACTION_WEIGHTS.items()),
        F.lit(0.0),
    )
    decay = F.pow(0.5, F.datediff(F.lit(cutoff), "event_date") / HALF_LIFE_DAYS)
    interests = stage(
        history.groupBy("user_id", "product_id").agg(
            F.log1p(F.sum(weight * decay)).alias("interest")
        )
    )
    depths = stage(
        interests.rows.groupBy("user_id").agg((F.count("*") + count).alias("depth")),
        most=F.max("depth"),
    )
    pages, profiles = _build_product_links(history)
    seen = stage(
        lookup(
            stage(lookup(interests.rows, profiles, ["product_id"], "left")).rows,
            depths,
            ["user_id"],
        )
    ).rows
    sources = seen.filter(F.col("total").isNotNull())

    seed_score = _link_score(F.get("rungs", count.bit_length()))
    seeds = stage(
        top_per_group(
            sources,
            ["user_id"],
            [seed_score.desc(), F.desc("interest"), "product_id"],
            1,
        )
    ).rows
    initial_candidates = _get_linked_candidates(
        seeds, pages, F.size("rungs")
    ).unionByName(_get_popular_candidates(interests, depths))
    initial_top_n = stage(
        _get_top_unseen_per_partition(initial_candidates, seen, count)
    ).rows

    last_ranked = initial_top_n.filter(F.col("rank_no") == count)
    thresholds = last_ranked.groupBy("user_id").agg(F.min(_ranking_key()).alias("bar"))
    passing_checkpoints = F.filter(
        "rungs",
        lambda checkpoint: F.isnull("bar")
        | (-_link_score(checkpoint) <= F.col("bar.shortfall")),
    )
    eligible_sources = (
        lookup(sources, thresholds, ["user_id"], "left")
        .withColumn("rungs", F.size(passing_checkpoints))
        .filter("rungs > 0")
    )
    linked = _get_linked_candidates(
        stage(eligible_sources).rows, pages, F.col("rungs"), "bar"
    )
    above_threshold = linked.filter(
        F.isnull("bar") | (_ranking_key() < F.col("bar"))
    ).drop("bar")
    top_n = _get_top_unseen_per_partition(
        above_threshold.unionByName(initial_top_n.select(*above_threshold.columns)),
        seen,
        count,
    )
    if (depths.measures["most"] or 0) > PRODUCTS_PER_PART:
        top_n = top_per_group(top_n, ["user_id"], _ranking_order(), count)
    return top_n.select("user_id", "rank_no", "product_id", "score")


def _build_product_links(history: DataFrame) -> tuple[Staged, Staged]:
    """Return each product's `links`, paginated by descending weight, and its profile.

    A profile holds the `total` link weight and, in `rungs`, checkpoint weights at ranks 1, 2, 4, 8 and so on.
    """
    transitions = stage(
        filter_product_transitions(count_view_transitions(history))
        .selectExpr(
            "stack(2, source, target, target, source) AS (product_id, neighbour)",
            "weight",
        )
        .groupBy("product_id", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )
    ranked = number_by_frequency(
        transitions.rows, "neighbour", "weight", "place", within=["product_id"]
    )
    by_page = ranked.groupBy("product_id", _page(F.col("place")).alias("page"))
    pages = stage(
        by_page.agg(
            F.collect_list(F.struct("place", "neighbour", "weight")).alias("links")
        )
    )
    checkpoints = F.sort_array(
        F.collect_list(F.when(F.bit_count("place") == 1, F.col("weight"))), asc=False
    )
    by_product = pages.rows.select("product_id", F.inline("links")).groupBy(
        "product_id"
    )
    return pages, stage(
        by_product.agg(F.sum("weight").alias("total"), checkpoints.alias("rungs"))
    )


def _get_linked_candidates(
    sources: DataFrame, pages: Staged, num_checkpoints: Column, *extra_cols: str
) -> DataFrame:
    """Score the links of each user's source products, up to rank min(`depth`, 2 ** `num_checkpoints` - 1)."""
    page_requests = sources.withColumn(
        "reach", F.least("depth", F.pow(2, num_checkpoints).cast("long") - 1)
    )
    page_requests = page_requests.withColumn(
        "page", F.explode(F.sequence(F.lit(0), _page(F.col("reach"))))
    )
    linked = (
        lookup(page_requests, pages, ["product_id", "page"])
        .select("*", F.inline("links"))
        .filter("place <= reach")
    )
    score = _link_score(F.col("weight"))
    return linked.select(
        "user_id",
        "depth",
        F.col("neighbour").alias("product_id"),
        score.alias("score"),
        *extra_cols,
    )


def _get_popular_candidates(interests: Staged, depths: Staged) -> DataFrame:
    """Return the `depth` most popular products for each user."""
    user_counts = stage(
        interests.rows.groupBy("product_id").agg(F.count("*").alias("users"))
    )
    ranked = number_by_frequency(user_counts.rows, "product_id", "users", "place")
    user_ranks = numbered_copies(depths.rows, F.col("depth"), "place")
    score = _round_score(POPULARITY_WEIGHT * F.col("users") / interests.row_count)
    candidates = lookup(
        user_ranks,
        ranked.filter(F.col("place") <= (depths.measures["most"] or 0)),
        ["place"],
    )
    return candidates.select("user_id", "depth", "product_id", score.alias("score"))


def _get_top_unseen_per_partition(
    candidates: DataFrame, seen: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` products not in `seen` for each partition of a user's candidates, in one shuffle."""
    seen_markers = seen.select(
        "user_id", "depth", "product_id", F.lit(float("inf")).alias("score")
    )
    unseen = (
        candidates.unionByName(seen_markers)
        .withColumn(
            "part",
            F.pmod(
                F.xxhash64("product_id"), F.ceil(F.col("depth") / PRODUCTS_PER_PART)
            ),
        )
        .repartition("user_id", "part")
        .groupBy("user_id", "part", "depth", "product_id")
        .agg(F.max("score").alias("score"))
        .filter(F.col("score") < float("inf"))
    )
    return top_per_group(unseen, ["user_id", "part"], _ranking_order(), count)


def _ranking_order() -> list[Column]:
    return [F.desc("score"), *tiebreak_order("product_id")]


def _ranking_key() -> Column:
    """Return a sort key whose ascending order matches `_ranking_order`."""
    bucket, product = tiebreak_order("product_id")
    return F.struct(
        (-F.col("score")).alias("shortfall"), bucket.alias("bucket"), product
    )


def _page(rank: Column) -> Column:
    return F.floor((rank - 1) / PAGE_LINKS)


def _link_score(weight: Column) -> Column:
    return _round_score(F.col("interest") * weight / F.col("total"))


def _round_score(score: Column) -> Column:
    """Round to single precision so that equal scores tie in every run, regardless of summation order."""
    return score.cast("float").cast("double")
