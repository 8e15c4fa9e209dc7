"""Partitioning and sort order for the data files of the raw and silver tables."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# event_date comes first because the date-partitioned writer requires that order and would otherwise sort again.
SILVER_ORDER = ("event_date", "event_time", "product_id")

_QUANTILES = 1024
_EVENT_SECONDS_SQL = "bigint(event_time - TIMESTAMP_NTZ '0001-01-01')"
_ROW_BYTES = 100
_MIN_ROWS_PER_TASK = 20_000


def dated_layout(events: DataFrame) -> DataFrame:
    """Add `event_date` and rebalance by it. Spark splits large partitions and coalesces small ones."""
    return _with_event_date(events).hint("rebalance", "event_date")


def sorted_layout(silver: DataFrame, row_count: int | None = None) -> DataFrame:
    """Sort by time, then product, within and across files. Spark runs an extra scan to sample the range boundaries.

    The partition count scales with `row_count` (computed if omitted), so the per-task sort size stays bounded.
    The input partition id breaks ties, so a burst of identical events can be split across several tasks.
    """
    num_partitions = _estimate_task_count(
        silver.sparkSession, silver.count() if row_count is None else row_count
    )
    partitioned = silver.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *SILVER_ORDER, "_origin")
    return _sort_within_partitions(partitioned.drop("_origin"))


def partition_local_layout(
    layout: Callable[[DataFrame], DataFrame] | None,
) -> Callable[[DataFrame], DataFrame] | None:
    """Return the partition-local step of `layout`, for tasks that each read one file already written with it."""
    return (
        _with_event_date
        if layout is dated_layout
        else _sort_within_partitions if layout is sorted_layout else layout
    )


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.col("event_time").cast("date"))


def _sort_within_partitions(silver: DataFrame) -> DataFrame:
    return silver.sortWithinPartitions(*SILVER_ORDER)


@dataclass(frozen=True)
class TimeRangeLayout:
    """A variant of `sorted_layout` that uses precomputed time `quantiles` and `row_count` to skip the sampling scan."""

    quantiles: Sequence[float]
    row_count: int

    @staticmethod
    def measure() -> Column:
        """Return the aggregate expression that computes the event time quantiles."""
        probabilities = f"from_json('{np.linspace(0, 1, _QUANTILES + 1).tolist()}', 'array<double>')"
        return F.expr(
            f"percentile_approx({_EVENT_SECONDS_SQL}, {probabilities}, {2 * _QUANTILES})"
        )

    def __call__(self, silver: DataFrame) -> DataFrame:
        """Assign each row to its range partition by binary search. Rows of a hot second that spans several
        ranges are distributed across them by input partition id.

        Falls back to `sorted_layout` if more partitions are needed than the quantiles can balance.
        """
        num_partitions = _estimate_task_count(silver.sparkSession, self.row_count)
        if 2 * num_partitions > _QUANTILES:
            return sorted_layout(silver, self.row_count)
        range_starts = np.take(
            self.quantiles, np.arange(num_partitions) * _QUANTILES // num_partitions
        )
        bounds, offsets, spans = np.unique(
            range_starts, return_index=True, return_counts=True
        )
        bounds_sql, offsets_sql, spans_sql = (
            f"from_json('{values.tolist()}', 'array<bigint>')"
            for values in (bounds, offsets, spans)
        )

        indexed = silver.selectExpr("*", f"{_EVENT_SECONDS_SQL} AS _second", "0 AS _at")
        for power in reversed(range((len(bounds) - 1).bit_length())):
            next_idx = f"_at + {2**power}"
            indexed = indexed.withColumn(
                "_at",
                F.expr(
                    f"if(_second >= get({bounds_sql}, {next_idx}), {next_idx}, _at)"
                ),
            )
        idx_in_span = f"""CASE WHEN _second > {bounds_sql}[_at] THEN {spans_sql}[_at] - 1
            WHEN _second = {bounds_sql}[_at] THEN spark_partition_id() % {spans_sql}[_at] ELSE 0 END"""
        assigned = indexed.selectExpr(
            *silver.columns, f"int({offsets_sql}[_at] + {idx_in_span}) AS _task"
        )
        return (
            assigned.repartitionById(num_partitions, "_task")
            .drop("_task")
            .sortWithinPartitions(*SILVER_ORDER)
        )


def _estimate_task_count(spark: SparkSession, row_count: int) -> int:
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    task_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, row_count / _MIN_ROWS_PER_TASK
    )
    return math.ceil(max(row_count * _ROW_BYTES / task_bytes, min_parallelism, 1))
