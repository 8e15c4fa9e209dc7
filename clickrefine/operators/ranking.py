"""Ranking operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrefine.operators.running import running_aggregates

_TIE_BUCKETS = 64


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in the column named by `rank`.

    Spark applies the limit in each input partition before the shuffle (for a `limit` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= limit)


def number_by_frequency(
    counts: DataFrame,
    key: str,
    frequency_col: str,
    rank_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers from 1, most frequent `key` first, globally or per `within` group.

    Ties are broken by `tiebreak_order`.
    """
    slice_no = F.struct(-F.col(frequency_col), tiebreak_order(key)[0])
    return running_aggregates(
        counts.withColumn(rank_col, F.lit(1)),
        within,
        slice_no,
        [key],
        {rank_col: F.sum},
    )


def tiebreak_order(key: str) -> list[Column]:
    """Return a deterministic sort order (hash bucket, then key) that lets tied rows be numbered in parallel."""
    return [F.pmod(F.xxhash64(key), F.lit(_TIE_BUCKETS)), F.col(key)]
