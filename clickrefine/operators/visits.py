"""Sessionisation of a user's events into visits, based on an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrefine.functions.times import time_bucket

VISIT_GAP = timedelta(minutes=30)


def visit_time_bucket(gap: timedelta = VISIT_GAP) -> Column:
    """Return a time bucket narrow enough that a user's events in it always belong to one visit.

    Pre-aggregating by user and bucket leaves at most 48 rows per user per day to sort, with the default gap.
    """
    return time_bucket(F.col("event_time"), gap).alias("slot")


def number_visits(intervals: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Add `visit_no`, starting at 1 per user_id, to activity intervals from started_at to ended_at.

    Intervals belong to the same visit if they overlap or are at most `gap` apart.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    active_until = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_visit_flag = F.when(F.col("started_at") <= active_until + gap, 0).otherwise(1)
    flagged = intervals.withColumn("visit_no", new_visit_flag)
    return flagged.withColumn(
        "visit_no", F.sum("visit_no").over(user_window).cast("int")
    )
