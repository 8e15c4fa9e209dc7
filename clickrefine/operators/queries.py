"""Queries that run each raw-to-silver step in isolation on the raw events in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickrefine.operators import clean, enrich
from clickrefine.operators.refine import filter_valid_events
from clickrefine.sources.datasets import raw_events, refined_events


def events_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events with a non-null product id."""
    return clean.require_product(raw_events(spark, data_dir))


def events_of_known_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw view, cart, removal and purchase events, matching the type case-insensitively."""
    return clean.allow_event_types(raw_events(spark, data_dir))


def events_within_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw events whose session does not exceed the cap."""
    return clean.drop_oversized_sessions(
        filter_valid_events(raw_events(spark, data_dir))
    )


def events_with_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events with the first two levels of their category path."""
    return enrich.split_category(raw_events(spark, data_dir))


def events_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events with date, hour and weekday columns."""
    return enrich.time_features(raw_events(spark, data_dir))


def events_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events with nulls replaced by the silver defaults."""
    return enrich.fill_defaults(raw_events(spark, data_dir))


def events_in_warehouse_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events conformed to the silver schema, with timestamps truncated to whole seconds."""
    enriched = enrich.time_features(enrich.split_category(raw_events(spark, data_dir)))
    return enrich.truncate_times(enrich.silver_projection(enriched))


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all steps and return the rows that a full load would write."""
    return refined_events(spark, data_dir)
