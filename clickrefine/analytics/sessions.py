"""Session summaries, path analysis, burst detection and sampling."""

from datetime import timedelta

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrefine.functions.events import (
    action,
    count_action,
    has_session,
    is_action,
    sum_revenue,
)
from clickrefine.functions.times import seconds_between, time_bucket
from clickrefine.operators.clean import session_sizes
from clickrefine.operators.joins import lookup
from clickrefine.operators.running import (
    TIME_SLICE,
    running_aggregates,
    with_rows_below,
)
from clickrefine.schema import ACTIONS, SESSION_CAP
from clickrefine.scratch import stage

ACTION_COUNTS = {
    "views": "view",
    "carts": "cart",
    "removals": "remove_from_cart",
    "purchases": "purchase",
}


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return each session's time range, action counts, distinct product count, entry and exit products and revenue."""
    by_session = events.filter(has_session()).groupBy("user_session")
    return by_session.agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        *(
            count_action(event_type).alias(name)
            for name, event_type in ACTION_COUNTS.items()
        ),
        F.size(F.collect_set("product_id")).cast("long").alias("products"),
        F.min_by("product_id", F.struct("event_time", "product_id")).alias(
            "entry_product"
        ),
        F.max_by(
            "product_id", F.struct("event_time", F.bitwise_not("product_id"))
        ).alias("exit_product"),
        sum_revenue().alias("revenue"),
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute the count, probability and exact median wait of each action transition, including 'start' and 'end'."""
    keys = ["from_type", "to_type"]
    action_order = F.array_position(F.lit(list(ACTIONS)), F.col("type"))
    session_window = Window.partitionBy("user_session").orderBy(
        "event_time", "tie_break"
    )
    state_transitions = (
        events.filter(has_session())
        .select("user_session", "event_time", action().alias("type"))
        .withColumn("tie_break", action_order)
        .withColumns(
            {
                "opening": F.when(F.row_number().over(session_window) == 1, "start"),
                "next_type": F.lead("type", default="end").over(session_window),
                "wait": seconds_between(
                    F.col("event_time"), F.lead("event_time").over(session_window)
                ),
            }
        )
        .selectExpr(
            "stack(2, type, next_type, wait, opening, type, NULL) AS (from_type, to_type, wait)"
        )
        .filter(F.col("from_type").isNotNull())
    )
    wait_histogram = stage(
        state_transitions.groupBy(*keys, "wait").agg(F.count("*").alias("rows_at"))
    ).rows

    # Safe to broadcast: one row per state pair, so at most 24 rows.
    totals = wait_histogram.groupBy(*keys).agg(F.sum("rows_at").alias("transitions"))
    rows_below = F.col("rows_below")
    total = F.col("transitions")
    is_median_bin = (2 * rows_below <= total) & (
        2 * (rows_below + F.col("rows_at")) >= total
    )
    medians = (
        with_rows_below(wait_histogram, keys, "wait")
        .join(F.broadcast(totals), keys)
        .filter(is_median_bin)
        .groupBy(*keys, total)
        .agg(F.avg("wait").alias("median_seconds"))
    )
    probability = total / F.sum(total).over(Window.partitionBy("from_type"))
    return medians.select(
        *keys, total, probability.alias("probability"), "median_seconds"
    )


def get_top_paths(events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the most frequent top-category paths (e.g. 'toys>home>toys') with total and converting session counts."""
    category_event = F.when(
        F.col("top_category") != "", F.struct("event_time", "top_category")
    )
    sessions = (
        events.filter(has_session())
        .groupBy("user_session")
        .agg(
            F.sort_array(F.collect_list(category_event))["top_category"].alias("stops"),
            F.bool_or(is_action("purchase")).alias("bought"),
        )
    )
    collapsed_path = F.filter(
        "stops", lambda category, index: ~category.eqNullSafe(F.get("stops", index - 1))
    )
    order_by = [F.desc("sessions"), "route"]
    return (
        sessions.filter(F.size("stops") > 0)
        .groupBy(F.array_join(collapsed_path, ">").alias("route"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("bought").alias("buying_sessions"),
        )
        .orderBy(*order_by)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*")
    )


def find_frequent_sequences(
    events: DataFrame, min_support: float = 0.01, max_length: int = 4
) -> DataFrame:
    """Find sequences of two or more top categories that occur in at least `min_support` of viewing sessions.

    Steps need not be consecutive, but their timestamps must be strictly increasing. Views with the same
    timestamp therefore form one itemset, and only patterns made of single-item itemsets are kept.
    """
    itemsets = (
        events.filter(is_action("view") & has_session() & (F.col("top_category") != ""))
        .select("user_session", "event_time", "top_category")
        .repartition("user_session")
        .groupBy("user_session", "event_time")
        .agg(F.collect_set("top_category").alias("categories"))
    )
    sorted_itemsets = F.sort_array(
        F.collect_list(F.struct("event_time", "categories"))
    )["categories"]
    sequences = stage(
        itemsets.groupBy("user_session")
        .agg(sorted_itemsets.alias("sequence"))
        .select("sequence")
    )

    # Lower the threshold slightly, because PrefixSpan converts it to a count using floating-point arithmetic.
    prefix_span = PrefixSpan(
        minSupport=min_support * (1 - 1e-9), maxPatternLength=max_length
    )
    items = F.flatten("sequence")
    return (
        prefix_span.findFrequentSequentialPatterns(sequences.rows)
        .filter((F.size("sequence") >= 2) & (F.size(items) == F.size("sequence")))
        .select(
            F.array_join(items, ".").alias("categories"),
            F.col("freq").alias("sessions"),
        )
        .withColumn("support", F.col("sessions") / sequences.row_count)
        .filter(F.col("support") >= min_support)
    )


def detect_bursts(
    events: DataFrame,
    window: timedelta = timedelta(seconds=60),
    min_events: int = 20,
    session_cap: int = SESSION_CAP,
) -> DataFrame:
    """Find sessions with at least `min_events` in a sliding `window`, with the peak count and when it first occurred.

    `events` need not be capped. Each event contributes +1 at its timestamp and -1 one `window` later,
    so the sliding count is a running sum and the cost stays linear regardless of burst density.
    """
    sizes = session_sizes(events.filter(has_session()), session_cap)
    candidates = stage(sizes.filter(F.col("events") >= min_events))
    time = F.col("event_time")
    deltas = (
        lookup(
            events.select("user_session", time),
            candidates,
            ["user_session"],
            "left_semi",
        )
        .select(
            "user_session",
            F.stack(F.lit(2), time, F.lit(1), time + window, F.lit(-1)).alias(
                "at", "level"
            ),
        )
        .groupBy("user_session", "at")
        .agg(F.sum("level").alias("level"))
    )
    counts = running_aggregates(
        deltas,
        ["user_session"],
        time_bucket(F.col("at"), TIME_SLICE),
        ["at"],
        {"level": F.sum},
    )
    return (
        counts.filter(F.col("level") >= min_events)
        .groupBy("user_session")
        .agg(
            F.max("level").alias("peak_events"),
            F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at"),
        )
        .join(candidates.join_side(), "user_session")
    )


def is_sampled(fraction: float = 0.1, seed: int = 0) -> Column:
    """Return a sampling predicate that hashes the session key, so the sample is consistent across loads."""
    num_buckets = 1 << 32
    return (
        F.pmod(F.xxhash64("user_session", F.lit(seed)), F.lit(num_buckets))
        < fraction * num_buckets
    )
