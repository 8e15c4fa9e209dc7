"""Visit, retention, activity and RFM reports for identified users."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrefine.functions.events import has_price, has_session, has_user, is_action
from clickrefine.functions.times import week_start
from clickrefine.operators.running import with_rows_below
from clickrefine.operators.visits import VISIT_GAP, number_visits, visit_time_bucket
from clickrefine.scratch import stage

ACTIVE_WINDOW_DAYS = (1, 7, 28)
SCORE_LEVELS = 5


def sessionise_visits(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return one row per visit, splitting each user's events on inactivity longer than `gap`, regardless of session."""
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    session_buckets = stage(
        events.filter(has_user())
        .withColumns(
            {"started_at": F.col("event_time"), "ended_at": F.col("event_time")}
        )
        .groupBy("user_id", visit_time_bucket(gap), "user_session")
        .agg(*time_bounds, F.count("*").alias("events"))
    ).rows
    visit_buckets = number_visits(
        session_buckets.groupBy("user_id", "slot").agg(*time_bounds), gap
    )
    return (
        session_buckets.join(
            visit_buckets.select("user_id", "slot", "visit_no"), ["user_id", "slot"]
        )
        .groupBy("user_id", "visit_no")
        .agg(
            *time_bounds,
            F.sum("events").alias("events"),
            F.count_distinct(F.when(has_session(), F.col("user_session"))).alias(
                "sessions"
            ),
        )
    )


def compute_retention(events: DataFrame) -> DataFrame:
    """Compute active users and retention rate by weekly cohort and week offset."""
    user_weeks = _collect_active_dates(events, week_start(F.col("event_date"))).select(
        F.col("dates")[0].alias("cohort_week"), F.explode("dates").alias("week")
    )
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    activity = user_weeks.groupBy("cohort_week", offset.alias("week_offset")).agg(
        F.count("*").alias("active_users")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return activity.select(
        "cohort_week", "week_offset", cohort_size.alias("cohort_users"), "active_users"
    ).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def count_active_users(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts and new user counts per date.

    Each user is counted once per date, based on their most recent active day. Active days are aggregated
    by date and gap to the next active day, so only those counts are exploded across subsequent dates.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    days_until_next = F.datediff(F.get("dates", F.col("index") + 1), "date")
    exploded_counts = (
        _collect_active_dates(events, F.col("event_date"))
        .select("dates", F.posexplode("dates").alias("index", "date"))
        .groupBy("date", F.least(days_until_next, F.lit(max_window_days)).alias("days"))
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("index") == 0).alias("newcomers"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
    )
    days_inactive = F.col("age")
    daily_counts = exploded_counts.groupBy(
        F.date_add("date", days_inactive).alias("event_date")
    ).agg(
        *(
            F.sum(F.when(days_inactive < days, F.col("users"))).alias(f"users_{days}d")
            for days in ACTIVE_WINDOW_DAYS
        ),
        F.sum(F.when(days_inactive == 0, F.col("newcomers"))).alias("new_users"),
    )
    active_dates = daily_counts.filter(F.col("users_1d").isNotNull())
    return active_dates.withColumn(
        "stickiness", F.col("users_1d") / F.col(f"users_{max_window_days}d")
    )


def _collect_active_dates(events: DataFrame, date: Column) -> DataFrame:
    """Collect each user's sorted distinct dates. Array size is bounded by the date range, not by event volume."""
    return (
        events.filter(has_user())
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set(date)).alias("dates"))
    )


def compute_rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, by the share of buyers ranked lower.

    Exact score thresholds are derived from histograms to avoid a global sort of buyers.
    """
    price_cents = F.round(F.round("price", 2) * 100).cast("long")
    buyers = stage(
        events.filter(is_action("purchase") & has_user() & has_price())
        .groupBy("user_id")
        .agg(
            F.unix_date(F.max("event_date")).alias("last_day"),
            F.size(F.collect_set("event_date")).cast("long").alias("purchase_days"),
            F.sum(price_cents).alias("spend_cents"),
        ),
        today=F.max("last_day"),
    )
    score_measures = {
        "r_score": "last_day",
        "f_score": "purchase_days",
        "m_score": "spend_cents",
    }
    histograms = (
        buyers.rows.unpivot([], list(score_measures.values()), "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("rows_at"))
    )
    score = F.expr(f"int(1 + {SCORE_LEVELS} * rows_below div {buyers.row_count})")
    # Safe to collect: one row per measure and score, so at most 15 rows.
    thresholds = (
        with_rows_below(histograms, ["measure"], "value")
        .groupBy("measure", score)
        .min("value")
        .collect()
    )

    def build_score_column(measure: str) -> Column:
        scores = [
            F.when(F.col(name) >= min_value, level)
            for name, level, min_value in thresholds
            if name == measure
        ]
        return F.array_max(F.array(F.lit(1), *scores))

    return buyers.rows.select(
        "user_id",
        (F.lit(buyers.measures["today"]) - F.col("last_day"))
        .cast("int")
        .alias("recency_days"),
        "purchase_days",
        "spend_cents",
        *(
            build_score_column(measure).alias(name)
            for name, measure in score_measures.items()
        ),
    )
