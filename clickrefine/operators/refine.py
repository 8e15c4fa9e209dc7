"""The raw-to-silver event transformation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickrefine.operators import clean, enrich
from clickrefine.schema import SESSION_CAP


def filter_valid_events(raw: DataFrame) -> DataFrame:
    """Keep events that have a timestamp, a product id and an allowed type. All columns are preserved."""
    return (
        raw.transform(clean.require_time)
        .transform(clean.require_product)
        .transform(clean.allow_event_types)
    )


def refine(
    raw: DataFrame,
    session_cap: int | None = SESSION_CAP,
    cap_within: Sequence[str] = (),
) -> DataFrame:
    """Drop invalid events and oversized sessions, then derive the silver columns.

    Only valid events count towards `session_cap`. The cap applies across all of `raw`, or per batch if the
    `cap_within` columns identify batches. Without a cap, all sessions are kept and `raw` may be a streaming
    DataFrame. Events are not deduplicated.
    """
    events = filter_valid_events(raw)
    if session_cap is not None:
        events = clean.drop_oversized_sessions(events, session_cap, cap_within)
    return (
        events.transform(enrich.split_category)
        .transform(enrich.time_features)
        .transform(enrich.fill_defaults)
        .transform(enrich.silver_projection)
    )
