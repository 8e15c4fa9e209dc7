"""Daily and hourly traffic reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrefine.functions.events import (
    count_action,
    has_session,
    has_user,
    sum_revenue,
)
from clickrefine.schema import ACTIONS


def compute_daily_metrics(events: DataFrame) -> DataFrame:
    """Compute daily event, user and session counts, conversion metrics, revenue and cumulative revenue."""
    session_metrics = events.groupBy(
        "event_date",
        F.when(has_user(), F.col("user_id")).alias("user"),
        F.when(has_session(), F.col("user_session")).alias("session"),
    ).agg(
        F.count("*").alias("events"),
        count_action("purchase").alias("purchases"),
        sum_revenue().alias("revenue"),
    )
    has_purchase = F.col("purchases") > 0
    daily_metrics = session_metrics.groupBy("event_date").agg(
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.count_distinct("user").alias("users"),
        F.count_distinct(F.when(has_purchase, F.col("user"))).alias("buyers"),
        F.count_distinct("session").alias("sessions"),
        F.count_distinct(F.when(has_purchase, F.col("session"))).alias(
            "buying_sessions"
        ),
        F.sum("revenue").alias("revenue"),
    )
    # The unpartitioned running total is safe because there is only one row per date.
    return daily_metrics.select(
        *daily_metrics.columns[:-1],
        F.try_divide("buying_sessions", "sessions").alias("conversion_rate"),
        "revenue",
        F.sum("revenue").over(Window.orderBy("event_date")).alias("revenue_to_date"),
    )


def build_traffic_cube(events: DataFrame) -> DataFrame:
    """Compute exact event, user and session counts by weekday, hour and action, with all subtotals (-1 or 'all').

    A plain cube with two distinct counts would shuffle each row 24 times. Instead, events are
    pre-aggregated to one row per session and hour, and actions stay pivoted until the final step.
    """
    time_dims = ["day_of_week", "event_hour"]
    event_types = [*ACTIONS, "all"]
    hourly_session_counts = events.groupBy(*time_dims, "user_id", "user_session").agg(
        *(count_action(name).alias(name) for name in ACTIONS), F.count("*").alias("all")
    )
    time_groupings = (time_dims, ["day_of_week"], ["event_hour"], [])
    grouping_sets = [
        [entity_key, *dims]
        for entity_key in ("user_id", "user_session")
        for dims in time_groupings
    ]
    entity_counts = hourly_session_counts.groupingSets(
        grouping_sets, "user_id", "user_session", *time_dims
    ).agg(*(F.sum(name).alias(name) for name in event_types))
    metrics = [
        F.struct(
            F.lit(name).alias("event_type"),
            F.sum(F.when(F.col("user_id").isNotNull(), F.col(name))).alias("events"),
            F.count_if(has_user() & (F.col(name) > 0)).alias("users"),
            F.count_if(has_session() & (F.col(name) > 0)).alias("sessions"),
        )
        for name in event_types
    ]
    totals = (
        entity_counts.fillna(-1, time_dims)
        .groupBy(*time_dims)
        .agg(F.array(*metrics).alias("figures"))
    )
    return totals.select(*time_dims, F.inline("figures")).filter(F.col("events") > 0)


def detect_hourly_anomalies(events: DataFrame, factor: int = 3) -> DataFrame:
    """Label each hourly event count as 'spike', 'drop' or 'normal' relative to the median for that hour of day."""
    counts = events.groupBy("event_date", "event_hour").count()
    zero_filled = (
        counts.groupBy("event_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("event_hour", "count"))).alias(
                "by_hour"
            )
        )
        .withColumn("event_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            "event_date",
            "event_hour",
            F.zeroifnull(F.try_element_at("by_hour", "event_hour")).alias("events"),
        )
    )
    actual = F.col("events")
    baseline = F.col("usual_events")
    label = (
        F.when(actual > factor * baseline, "spike")
        .when(factor * actual < baseline, "drop")
        .otherwise("normal")
    )
    with_baseline = zero_filled.withColumn(
        "usual_events", F.median(actual).over(Window.partitionBy("event_hour"))
    )
    return with_baseline.withColumn("verdict", label)
