"""Filters that determine which raw events are loaded into silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.functions.events import is_action, session_key
from clickrefine.operators.joins import lookup
from clickrefine.schema import ACTIONS, SESSION_CAP
from clickrefine.scratch import Staged, stage

# Up to this total size, the keys of oversized sessions are inlined in the query plan to avoid a join.
INLINE_BYTES = 16 * 1024


def require_time(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_time").isNotNull())


def require_product(events: DataFrame) -> DataFrame:
    return events.filter(F.col("product_id").isNotNull())


def allow_event_types(events: DataFrame, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """Keep events whose type matches one of `actions`, ignoring case. The original casing is preserved."""
    return events.filter(is_action(*actions))


def session_sizes(
    events: DataFrame, cap: int = SESSION_CAP, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count events by `group_cols` and session, and flag the counts that exceed `cap`."""
    sizes = events.groupBy(*group_cols, session_key().alias("user_session")).agg(
        F.count("*").alias("events")
    )
    return sizes.withColumn("over_cap", F.col("events") > cap)


def heavy_sessions(
    events: DataFrame, cap: int = SESSION_CAP, group_cols: Sequence[str] = ()
) -> Staged:
    """Return the `session_key` of each session with more than `cap` events, in one pass with partial aggregation."""
    oversized = session_sizes(events, cap, group_cols).filter("over_cap")
    return stage(
        oversized.select(
            *group_cols, F.col("user_session").alias("session_key"), "over_cap"
        )
    )


def exclude_sessions(
    events: DataFrame, oversized: Staged, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Remove the events of the sessions returned by `heavy_sessions`.

    Matching against the few sessions to drop, rather than the many to keep, lets the events be filtered
    map-side. They are only shuffled if the set of sessions to drop is too large to broadcast.
    """
    if not oversized.row_count:
        return events
    if oversized.size_bytes <= INLINE_BYTES and not group_cols:
        return events.filter(
            ~session_key().isin(
                [row["session_key"] for row in oversized.rows.collect()]
            )
        )
    keyed = events.withColumn("session_key", session_key())
    return lookup(keyed, oversized, [*group_cols, "session_key"], "left_anti").select(
        *events.columns
    )


def drop_oversized_sessions(
    events: DataFrame, cap: int = SESSION_CAP, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop all events of sessions with more than `cap` events. Sessions with exactly `cap` events are kept."""
    return exclude_sessions(events, heavy_sessions(events, cap, group_cols), group_cols)
