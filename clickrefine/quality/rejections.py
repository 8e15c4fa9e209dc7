"""Reports on events rejected by the refinement rules, and on accepted events that violate warehouse types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.functions.events import count_action, is_valid, session_key
from clickrefine.functions.times import truncate_to_seconds
from clickrefine.operators.clean import heavy_sessions
from clickrefine.operators.joins import lookup
from clickrefine.operators.refine import filter_valid_events
from clickrefine.schema import ID_COLUMNS, RAW_COLUMNS, SESSION_CAP
from clickrefine.sources.warehouse import violation_conditions

CANDIDATE_CAPS = (10, 50, 100, 500, 1000, 5000, 10000)


def rejections(raw: DataFrame, session_cap: int = SESSION_CAP) -> DataFrame:
    """Return the raw events that a full load rejects, unmodified, with the first matching `reason`."""
    reason = (
        F.when(F.col("event_time").isNull(), "no_time")
        .when(F.col("product_id").isNull(), "no_product")
        .when(~is_valid(), "bad_type")
        .when(F.col("over_cap"), "heavy_session")
    )
    oversized_sessions = heavy_sessions(filter_valid_events(raw), session_cap)
    flagged = lookup(
        raw.withColumn("session_key", session_key()),
        oversized_sessions,
        ["session_key"],
        "left",
    )
    return flagged.select(*RAW_COLUMNS, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def evaluate_session_caps(
    raw: DataFrame, caps: Sequence[int] = CANDIDATE_CAPS
) -> DataFrame:
    """Report how much data each of `caps` would drop and keep. All caps are evaluated in a single pass."""
    session_counts = (
        filter_valid_events(raw)
        .groupBy(session_key())
        .agg(F.count("*").alias("events"), count_action("purchase").alias("purchases"))
    )

    def build_cap_metrics(cap: int) -> Column:
        exceeds_cap = F.col("events") > cap
        return F.struct(
            F.lit(cap).alias("cap"),
            F.count_if(exceeds_cap).alias("sessions_dropped"),
            _sum_if(exceeds_cap, "events").alias("rows_dropped"),
            _sum_if(exceeds_cap, "purchases").alias("purchases_dropped"),
            _sum_if(~exceeds_cap, "events").alias("rows_kept"),
        )

    return session_counts.agg(
        F.array(*map(build_cap_metrics, caps)).alias("outcomes")
    ).select(F.inline("outcomes"))


def _sum_if(condition: Column, name: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))


def type_violations(silver: DataFrame) -> DataFrame:
    """Validate events against unsigned ID and second-precision timestamp types, returning one row per violation."""
    event_time = F.col("event_time")
    conditions = {
        **violation_conditions(),
        "fractional_second": truncate_to_seconds(event_time) != event_time,
    }
    violation = F.explode(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    invalid_df = silver.filter(F.greatest(*conditions.values()))
    exploded_df = invalid_df.select(
        "event_time", *ID_COLUMNS, "user_session", violation.alias("problem")
    )
    return exploded_df.filter(F.col("problem").isNotNull())
