"""Late-arriving data analysis: the rows read, missed and pending under an event_time watermark."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrefine.functions.events import count_action, sum_revenue, session_key
from clickrefine.functions.times import seconds_between, time_bucket
from clickrefine.operators.clean import require_time
from clickrefine.operators.joins import lookup
from clickrefine.operators.refine import filter_valid_events
from clickrefine.operators.running import TIME_SLICE, running_aggregates
from clickrefine.schema import SESSION_CAP
from clickrefine.sources.marks import latest_watermarks


def trace_watermark(raw: DataFrame) -> DataFrame:
    """Simulate an incremental run after each load, and report the watermark advance and missed row count."""
    event_time = F.col("event_time")
    hwm_before = F.col("hwm_before")
    is_late = event_time <= hwm_before
    return (
        lookup(raw, _previous_watermarks(raw), ["load_no"])
        .groupBy("load_no", "hwm_before")
        .agg(
            F.greatest(hwm_before, F.max(event_time)).alias("hwm_after"),
            (F.count(event_time) - F.count_if(is_late)).alias("rows_read"),
            F.count_if(is_late).alias("rows_missed"),
            F.count_if(event_time.isNull()).alias("rows_untimed"),
            seconds_between(F.min(F.when(is_late, event_time)), hwm_before).alias(
                "max_lag_seconds"
            ),
        )
    )


def delay_distribution(raw: DataFrame) -> DataFrame:
    """Aggregate valid late events by the number of whole days they lag the watermark on arrival.

    `share_recovered` is the cumulative fraction of late events that a lookback covering that day would
    recover. Use it to choose a watermark delay or backfill interval.
    """
    delay_seconds = seconds_between(F.col("event_time"), F.col("hwm_before"))
    delay_buckets = (
        lookup(filter_valid_events(raw), _previous_watermarks(raw), ["load_no"])
        .filter(F.col("event_time") <= F.col("hwm_before"))
        .groupBy(
            F.floor(delay_seconds / timedelta(days=1).total_seconds()).alias(
                "days_late"
            )
        )
        .agg(
            F.count("*").alias("events"),
            count_action("purchase").alias("purchases"),
            sum_revenue().alias("revenue"),
        )
    )
    # These unpartitioned windows process only one row per day of delay.
    cumulative, total = (
        F.sum("events").over(window)
        for window in (Window.orderBy("days_late"), Window.partitionBy())
    )
    return delay_buckets.withColumn("share_recovered", cumulative / total)


def incremental_drift(raw: DataFrame, session_cap: int = SESSION_CAP) -> DataFrame:
    """Compare, per date, the valid rows kept by one full load and by an incremental run after each load.

    Incremental runs miss late rows, and keep sessions that exceed the cap only across batches.
    """
    is_on_time = F.col("hwm_before").isNull() | (
        F.col("event_time") > F.col("hwm_before")
    )
    # Pre-aggregate so the windows process one row per session, load and date, regardless of session size.
    session_counts = (
        lookup(filter_valid_events(raw), _previous_watermarks(raw), ["load_no"])
        .groupBy(session_key().alias("session"), "load_no", _date("event_time"))
        .agg(F.count("*").alias("valid"), F.count_if(is_on_time).alias("read"))
        .withColumn(
            "in_full", F.sum("valid").over(Window.partitionBy("session")) <= session_cap
        )
        .withColumn(
            "in_batch",
            F.sum("read").over(Window.partitionBy("session", "load_no")) <= session_cap,
        )
    )
    full_count = F.when(F.col("in_full"), F.col("valid")).otherwise(0)
    incremental_count = F.when(F.col("in_batch"), F.col("read")).otherwise(0)
    overlap_count = F.least(full_count, incremental_count)
    return session_counts.groupBy("event_date").agg(
        F.sum("valid").alias("valid_rows"),
        F.sum(full_count).alias("full_rows"),
        F.sum(incremental_count).alias("incremental_rows"),
        F.sum(full_count - overlap_count).alias("only_full"),
        F.sum(incremental_count - overlap_count).alias("only_incremental"),
    )


def watermark_backlog(raw: DataFrame, watermark_history: DataFrame) -> DataFrame:
    """Return the pending row count, pending date count and next value for each current event_time watermark.

    The watermarks are unioned into a timeline of row counts, which is summed in descending time order.
    The timeline has one row per date, or one per timestamp on dates that contain a watermark.
    """
    time_history = watermark_history.filter(F.col("hwm_expression") == "event_time")
    watermarks = latest_watermarks(time_history).withColumn(
        "hwm_value", F.col("hwm_value").cast("timestamp_ntz")
    )
    watermark_dates = watermarks.select(
        _date("hwm_value"), F.lit(True).alias("marked")
    ).distinct()
    row_counts = (
        lookup(
            require_time(raw).select("event_time", _date("event_time")),
            watermark_dates,
            ["event_date"],
            "left",
        )
        .groupBy("event_date", F.when(F.col("marked"), F.col("event_time")))
        .agg(F.max("event_time").alias("at"), F.count("*").alias("pending_rows"))
        .select("event_date", "at", "pending_rows")
    )
    daily_max_times = row_counts.groupBy("event_date").agg(
        F.max("at").alias("at"), F.lit(1).alias("pending_dates")
    )
    timeline = (
        row_counts.unionByName(daily_max_times, allowMissingColumns=True)
        .withColumn("next_hwm", F.col("at"))
        .unionByName(
            watermarks.select("hwm_name", F.col("hwm_value").alias("at")),
            allowMissingColumns=True,
        )
    )
    running_totals = running_aggregates(
        timeline,
        keys=[],
        slice_no=F.coalesce(-time_bucket(F.col("at"), TIME_SLICE), F.lit(float("inf"))),
        order=[F.desc_nulls_last("at"), F.asc_nulls_last("hwm_name")],
        totals={"pending_rows": F.sum, "pending_dates": F.sum, "next_hwm": F.max},
    )
    return (
        running_totals.filter(F.col("hwm_name").isNotNull())
        .withColumns(
            {"hwm_value": F.col("at"), "next_hwm": F.coalesce("next_hwm", "at")}
        )
        .select("hwm_name", "hwm_value", "pending_rows", "pending_dates", "next_hwm")
        .fillna(0)
    )


def _previous_watermarks(raw: DataFrame) -> DataFrame:
    """Return one row per load with the maximum event_time across all previous loads."""
    previous_loads = Window.orderBy("load_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_times = raw.groupBy("load_no").agg(F.max("event_time").alias("newest"))
    return max_times.select(
        "load_no", F.max("newest").over(previous_loads).alias("hwm_before")
    )


def _date(timestamp_column: str) -> Column:
    return F.col(timestamp_column).cast("date").alias("event_date")
