"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickrefine.operators.clean import session_sizes
from clickrefine.operators.refine import filter_valid_events
from clickrefine.quality import lateness, profiling, rejections
from clickrefine.sources.datasets import (
    csv_lines,
    raw_events,
    refined_events,
    saved_watermarks,
)
from clickrefine.sources.tables import publish


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid events per session and flag sessions that exceed the cap."""
    return session_sizes(filter_valid_events(raw_events(spark, data_dir)))


def session_cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each candidate session cap would drop."""
    return rejections.evaluate_session_caps(raw_events(spark, data_dir))


def rejected_events(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Write the events that a full load rejects to a quarantine table, with the rejection reason."""
    return publish(
        rejections.rejections(raw_events(spark, data_dir)),
        "rejected_events",
        tables_dir,
    )


def silver_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refined events that do not fit a schema with unsigned IDs and second-precision timestamps."""
    return rejections.type_violations(refined_events(spark, data_dir))


def hwm_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the event_time watermark advances with each load and how many late rows it misses."""
    return lateness.trace_watermark(raw_events(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay distribution and revenue of late events missed by the event_time watermark."""
    return lateness.delay_distribution(raw_events(spark, data_dir))


def hwm_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending raw rows above each saved watermark."""
    return lateness.watermark_backlog(
        raw_events(spark, data_dir), saved_watermarks(spark, data_dir)
    )


def full_vs_incremental_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incrementally loaded silver with a full load, per date."""
    return lateness.incremental_drift(raw_events(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality, skew and string length for each event column."""
    return profiling.column_profile(raw_events(spark, data_dir))


def dedupe_events(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated raw events with their occurrence counts."""
    return publish(
        profiling.deduplicate_with_counts(raw_events(spark, data_dir)),
        "distinct_events",
        tables_dir,
    )


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories and products with conflicting attribute values across events."""
    return profiling.conflicting_attributes(raw_events(spark, data_dir))


def load_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in event types, categories and brands between consecutive loads."""
    return profiling.distribution_drift(raw_events(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent session, user and product keys in the raw table."""
    return profiling.hot_keys(raw_events(spark, data_dir))
