"""Approximate aggregations using bounded-size sketches. Only the sketches are shuffled, never the events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.functions.events import action, has_price, has_user
from clickrefine.functions.times import week_start
from clickrefine.operators.joins import lookup
from clickrefine.operators.multiset import numbered_copies
from clickrefine.operators.ranking import number_by_frequency
from clickrefine.scratch import stage

# Sketches of 2**14 entries have a relative standard error of about 0.8%.
SKETCH_BITS = 14
PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of user IDs per date and top category."""
    identified = events.filter(has_user())
    return identified.groupBy("event_date", "top_category").agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    )


def estimate_users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge `build_daily_user_sketches` output into user estimates per 'day', 'week' and 'all' (dated 1970-01-01)."""
    date = F.col("event_date")
    starts = {
        "day": date,
        "week": week_start(date),
        "all": F.date_from_unix_date(F.lit(0)),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        daily_sketches.select(F.inline(F.array(*periods)), "top_category", "sketch")
        .groupBy("grain", "period_start", "top_category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))
    )


def estimate_price_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate price quantiles per top category and action, with a relative rank error of at most 1/`accuracy`."""
    estimates = F.percentile_approx("price", list(PRICE_QUANTILES.values()), accuracy)
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(PRICE_QUANTILES)
    ]
    return (
        events.filter(has_price())
        .groupBy("top_category", action().alias("event_type"))
        .agg(F.count("*").alias("events"), *quantiles)
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate user union and intersection sizes for top category pairs, using one Theta sketch per category.

    Returns one row for every pair. Pairs are generated from category names only, then joined to the sketches.
    """
    audiences = stage(
        events.filter(has_user() & (F.col("top_category") != ""))
        .groupBy("top_category")
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )
    categories = audiences.rows.select("top_category", F.lit(1).alias("once"))
    indexed_categories = stage(
        number_by_frequency(categories, "top_category", "once", "number").drop("once")
    )
    pair_indices = numbered_copies(
        indexed_categories.rows, F.col("number") - 1, "earlier"
    )
    pairs = lookup(
        pair_indices, indexed_categories.renamed("partner", "earlier"), ["earlier"]
    ).select(
        F.least("top_category", "partner").alias("category_a"),
        F.greatest("top_category", "partner").alias("category_b"),
    )
    for side in "ab":
        pairs = lookup(
            pairs, audiences.renamed(f"category_{side}", side), [f"category_{side}"]
        )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    overlap_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("users_either"),
        overlap_size.alias("users_both"),
    )
