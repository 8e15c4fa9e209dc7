"""Data retention jobs: expire old events and process user erasure requests.

Both jobs replace only the affected date partitions. Replaced directories are no longer part of the table,
but remain on disk until the storage owner deletes the table's `unused_folders()`.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrefine.analytics.sessions import ACTION_COUNTS
from clickrefine.functions.events import (
    count_action,
    has_session,
    has_user,
    sum_revenue,
)
from clickrefine.operators.joins import lookup
from clickrefine.scratch import Staged, stage, temporary_stages
from clickrefine.sources.keyed import KeyedTable
from clickrefine.sources.tables import ParquetTable, literal_rows

log = logging.getLogger(__name__)


def summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the `daily_product_totals` of expired events, partitioned by date."""
    schema_ddl = f"event_date date, product_id bigint, {' bigint, '.join(ACTION_COUNTS)} bigint, revenue double"
    return KeyedTable(
        spark, path, schema_ddl, ["event_date", "product_id"], shard=F.col("event_date")
    )


def daily_product_totals(silver: DataFrame) -> DataFrame:
    """Aggregate revenue and event counts by type for each date and product."""
    counts = [
        count_action(action).alias(name) for name, action in ACTION_COUNTS.items()
    ]
    return silver.groupBy("event_date", "product_id").agg(
        *counts, sum_revenue().alias("revenue")
    )


def totals_by_tier(silver: ParquetTable, summary: KeyedTable) -> DataFrame:
    """Return the `daily_product_totals` of both expired and retained events, labelled with their storage `tier`."""
    tiers = {"summary": summary.read(), "silver": daily_product_totals(silver.read())}
    summary_df, silver_df = (
        df.withColumn("tier", F.lit(tier)) for tier, df in tiers.items()
    )
    return summary_df.unionByName(silver_df).select(
        "event_date", "product_id", "tier", *ACTION_COUNTS, "revenue"
    )


@temporary_stages()
def expire(silver: ParquetTable, summary: KeyedTable, cutoff: date) -> None:
    """Roll up the events before `cutoff` into `summary`, then delete them from `silver`.

    The summary's batch ID records which silver version was aggregated. If a run fails between the two steps,
    the next run completes it, even if events were appended in the meantime.
    """
    _drop_summarised_partitions(silver, summary.last_batch())
    if expired_dates := _dates_before(silver, cutoff):
        batch_id = f"expiry {silver.version()} {cutoff}"
        totals = daily_product_totals(silver.read_partitions(expired_dates))
        summary.accumulate(
            totals, dict.fromkeys([*ACTION_COUNTS, "revenue"], F.sum), batch_id
        )
        _drop_summarised_partitions(silver, batch_id)
    log.info("Expired %d dates before %s", len(expired_dates), cutoff)


def _drop_summarised_partitions(silver: ParquetTable, batch_id: str) -> None:
    if not batch_id or silver.has_batch(batch_id):
        return
    _, version, cutoff = batch_id.split()
    if any(commit.mode != "append" for commit in silver.history(since=int(version))):
        raise RuntimeError(
            f"{silver.path} was rewritten during an unfinished expiry of the dates before {cutoff}."
        )
    empty_df = literal_rows(silver.spark, [], silver.schema)
    silver.replace_partitions(
        _dates_before(silver, date.fromisoformat(cutoff)),
        empty_df,
        batch_id,
        as_of=int(version),
    )


def _dates_before(silver: ParquetTable, cutoff: date) -> list[str]:
    # Years after 9999 are formatted with a leading plus sign, which would sort before the cutoff.
    return [
        day
        for day in silver.writes_by_partition()
        if day < cutoff.isoformat() and not day.startswith("+")
    ]


@dataclass(frozen=True)
class ErasureResult:
    """Deleted row counts per table, and the replaced directories to remove to make the erasure permanent."""

    raw_rows: int
    silver_rows: int
    folders_to_remove: Sequence[str]


@temporary_stages()
def erase_users(
    raw: ParquetTable, silver: ParquetTable, requests: DataFrame
) -> ErasureResult:
    """Delete the events of each `user_id` in `requests`, along with anonymous events in those users' sessions.

    Other users' events in those sessions are kept. Duplicate requests, unknown users and placeholder IDs are
    ignored, and watermarks are unchanged. Sessions are identified from the raw rows, so those are deleted last:
    a retry after a partial failure then finds the same sessions.
    """
    users = stage(
        requests.filter(has_user())
        .select(F.col("user_id").cast("long").alias("user_id"))
        .distinct()
    )
    candidate_counts = _count_erasure_candidates(raw, silver, users)
    user_session_counts = candidate_counts.rows.filter(
        F.col("in_raw") & F.col("of_user") & has_session()
    )
    user_sessions = candidate_counts.bounding(
        user_session_counts.select("user_session").distinct()
    )
    # Only the few sessions with anonymous events can match rows not already matched by user ID.
    anonymous = candidate_counts.rows.filter("of_user IS NULL").select("user_session")
    sessions = stage(
        lookup(
            anonymous, user_sessions, ["user_session"], "left_semi", rarely_found=True
        ).distinct()
    )

    matched = _with_match_flag(candidate_counts.rows, sessions, "of_session").filter(
        "of_user OR of_session"
    )
    raw_counts_by_date, silver_counts_by_date = {}, {}
    for in_raw, day, row_count in (
        matched.groupBy("in_raw", F.col("day").cast("string"))
        .agg(F.sum("count"))
        .collect()
    ):
        (raw_counts_by_date if in_raw else silver_counts_by_date)[day] = row_count
    _erase(silver, silver_counts_by_date, users, sessions)
    _erase(raw, raw_counts_by_date, users, sessions)

    raw_rows = sum(raw_counts_by_date.values())
    silver_rows = sum(silver_counts_by_date.values())
    result = ErasureResult(
        raw_rows, silver_rows, [*raw.unused_folders(), *silver.unused_folders()]
    )
    log.info("Erased %d raw rows and %d silver rows", raw_rows, silver_rows)
    return result


def _count_erasure_candidates(
    raw: ParquetTable, silver: ParquetTable, users: Staged
) -> Staged:
    """Count the requested users' events (`of_user`) and anonymous events per table, date and session.

    A single scan determines the sessions to erase, the partitions to rewrite and the rows deleted from each.
    """
    raw_events, silver_events = (
        table.read().select(
            F.lit(in_raw).alias("in_raw"), "event_time", "user_id", "user_session"
        )
        for table, in_raw in ((raw, True), (silver, False))
    )
    events = _with_match_flag(raw_events.unionByName(silver_events), users, "of_user")
    candidates = events.filter(
        F.when(has_user(), F.col("of_user")).otherwise(has_session())
    )
    day = F.col("event_time").cast("date").alias("day")
    return stage(candidates.groupBy("in_raw", day, "user_session", "of_user").count())


def _erase(
    table: ParquetTable, dates: Collection[str | None], users: Staged, sessions: Staged
) -> None:
    def drop_matching_events(events: DataFrame) -> DataFrame:
        flagged = _with_match_flag(
            _with_match_flag(events, users, "of_user"), sessions, "of_session"
        )
        return flagged.filter(
            F.when(has_user(), F.col("of_user")).otherwise(F.col("of_session")).isNull()
        )

    if dates and users.fits_broadcast and sessions.fits_broadcast:
        table.filter_partitions(dates, drop_matching_events)
    elif dates:
        table.replace_partitions(
            dates, drop_matching_events(table.read_partitions(dates))
        )


def _with_match_flag(df: DataFrame, keys: Staged, flag_column: str) -> DataFrame:
    """Add `flag_column`, which is true for rows that match one of `keys` and null otherwise."""
    flagged_keys = replace(keys, rows=keys.rows.withColumn(flag_column, F.lit(True)))
    return lookup(df, flagged_keys, keys.rows.columns, "left")
