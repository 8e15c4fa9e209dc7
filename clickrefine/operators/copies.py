"""Aggregation of duplicate events, optimised for data in which most events are unique."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.operators.joins import Salting

# Limits memory use: a task holds every distinct event it receives in a hash table.
EVENTS_PER_TASK = 1_000_000
# Up to this many partitions, Spark bypasses the sort when writing a shuffle.
_UNSORTED_TASKS = 200
_MIN_EVENTS_PER_TASK = 50_000


def aggregate_duplicates(
    events: DataFrame, dedup_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `events.groupBy(*dedup_keys).agg(*aggregates)`. `dedup_keys` must include event_time.

    A plain groupBy would run a map-side aggregation that barely reduces the data, then shuffle on all key columns.
    This repartitions by hour and visitor first instead. A visit's events stay colocated, so the shuffle and the
    output files compress much better. Only events with hot keys are still partially aggregated before their shuffle.
    """
    visitor_cols = [name for name in ("user_session", "user_id") if name in dedup_keys]
    keyed = events.withColumn(
        "_visit",
        F.hash(F.col("event_time").cast("date"), F.hour("event_time"), *visitor_cols),
    )
    salting, row_count = Salting.with_total(keyed, ["_visit"])
    num_partitions = math.ceil(
        max(
            row_count / EVENTS_PER_TASK,
            min(row_count / _MIN_EVENTS_PER_TASK, _UNSORTED_TASKS),
            1,
        )
    )
    non_skewed = keyed.filter(~salting.is_hot()).repartition(num_partitions, "_visit")
    aggregated = (
        non_skewed.groupBy("_visit", *dedup_keys).agg(*aggregates).drop("_visit")
    )
    if not salting.hot_hashes:
        return aggregated
    return aggregated.unionByName(
        keyed.filter(salting.is_hot()).groupBy(*dedup_keys).agg(*aggregates)
    )
