"""Transformations that derive the silver columns from cleaned events. Together they compile to one projection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.functions.categories import first_level, second_level
from clickrefine.functions.times import truncate_to_seconds
from clickrefine.schema import SILVER_DEFAULTS, SILVER_SCHEMA


def split_category(events: DataFrame) -> DataFrame:
    """Add the first two levels of the category path. Missing levels are null."""
    path = F.col("category_code")
    return events.withColumns(
        {"top_category": first_level(path), "sub_category": second_level(path)}
    )


def time_features(events: DataFrame) -> DataFrame:
    """Add the UTC date, the hour, and the weekday from Sunday (1) to Saturday (7)."""
    event_time = F.col("event_time")
    return events.withColumns(
        {
            "event_date": event_time.cast("date"),
            "event_hour": F.hour(event_time),
            "day_of_week": F.dayofweek(event_time),
        }
    )


def fill_defaults(
    events: DataFrame, defaults: Mapping[str, object] = SILVER_DEFAULTS
) -> DataFrame:
    """Fill nulls in the columns that have a default. Unlike `fillna`, this preserves NaN."""
    fill_cols = defaults.keys() & set(events.columns)
    return events.withColumns(
        {name: F.coalesce(name, F.lit(defaults[name])) for name in fill_cols}
    )


def silver_projection(events: DataFrame) -> DataFrame:
    """Select, reorder and cast columns to match the silver schema."""
    return events.to(SILVER_SCHEMA)


def truncate_times(events: DataFrame) -> DataFrame:
    """Truncate event times to whole seconds, for a warehouse column without sub-second precision."""
    return events.withColumn("event_time", truncate_to_seconds(F.col("event_time")))
