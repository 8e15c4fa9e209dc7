"""Running aggregates over groups of any size.

A window function processes each group in one task, which fails on a hot key. This module splits the ordered range
into slices and scans each one independently, starting from a seed row that aggregates the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Aggregate = Callable[[str], Column]

TIME_SLICE = timedelta(hours=1)
_SLICES_PER_DOUBLING = 64


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slice_no: Column,
    order: Sequence[Column | str],
    totals: Mapping[str, Aggregate],
    *,
    exclusive: bool = False,
) -> DataFrame:
    """Replace each column named in `totals` with its running aggregate within the group.

    The aggregates must be `F.sum`, `F.min` or `F.max`. The window frame includes the current row and its ties
    in `order`, or only the preceding rows if `exclusive`. `slice_no` must be non-decreasing along `order`.
    For any group, a task holds at most one slice, or one summary row per slice.
    """
    sliced = df.withColumn("_slice", slice_no)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in totals.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_slices)
                for name, agg_fn in totals.items()
            }
        )
        .dropna(how="all", subset=list(totals))
        .withColumn("_seed", F.lit(True))
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.desc_nulls_last("_seed"), *order
    )
    if exclusive:
        running_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in totals.items()}
        )
        .filter(F.col("_seed").isNull())
        .drop("_slice", "_seed")
    )


def with_rows_below(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute exact ranks from a histogram.

    `histogram` has one row per group and numeric value in `value_col`, with its frequency in `rows_at`. The new
    column `rows_below` counts the group's rows with a smaller value. Nulls sort first.
    """
    log_bucket = F.signum(value_col) * F.floor(
        F.log2(1.0 + F.abs(value_col)) * _SLICES_PER_DOUBLING
    )
    counts = histogram.withColumn("rows_below", F.col("rows_at"))
    cumulative = running_aggregates(
        counts, keys, log_bucket, [value_col], {"rows_below": F.sum}, exclusive=True
    )
    return cumulative.fillna(0, ["rows_below"])
