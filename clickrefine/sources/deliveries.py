"""Reconstruct historical snapshots of the raw table from load numbers, for replaying jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A replay runs the job after each of these loads, and once more at the end.
REPLAY_CUTOFFS = (14, 28)


def snapshots(
    raw_df: DataFrame, cutoffs: Sequence[int] = REPLAY_CUTOFFS
) -> list[DataFrame]:
    """Return a snapshot of the raw table as of each cutoff, followed by the current table."""
    return [*(raw_df.filter(F.col("load_no") <= cutoff) for cutoff in cutoffs), raw_df]


def incremental_batches(
    raw_df: DataFrame, cutoffs: Sequence[int] = REPLAY_CUTOFFS
) -> list[DataFrame]:
    """Return the rows added in each snapshot since the previous one."""
    first_df, *later_dfs = snapshots(raw_df, cutoffs)
    return [
        first_df,
        *(
            df.filter(F.col("load_no") > cutoff)
            for df, cutoff in zip(later_dfs, cutoffs)
        ),
    ]
