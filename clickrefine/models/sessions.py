"""Session-level bot and anomaly detection. No session cap is needed, as a session's events are never collected."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrefine.functions.events import count_action, has_session, has_user
from clickrefine.functions.times import seconds_between, time_bucket
from clickrefine.models.classifier import with_probability
from clickrefine.operators.joins import lookup
from clickrefine.scratch import stage

# Relative error of the approximate distinct counts. They are only used as features, so a small sketch is enough.
_DISTINCT_ERROR = 0.1
_NON_FEATURE_COLUMNS = ("user_session", "events")


def build_session_features(events: DataFrame) -> DataFrame:
    """Return one row per session with its key, event count, and ratio or log-scaled features."""
    distinct_cols = {
        "products": F.col("product_id"),
        "categories": F.col("category_id"),
        "minutes": time_bucket(F.col("event_time"), timedelta(minutes=1)),
    }
    sessions = (
        events.filter(has_session())
        .groupBy("user_session")
        .agg(
            F.count("*").alias("events"),
            seconds_between(F.min("event_time"), F.max("event_time")).alias("seconds"),
            count_action("cart").alias("carts"),
            count_action("purchase").alias("purchases"),
            F.count_if(~has_user()).alias("anonymous"),
            *(
                F.approx_count_distinct(value, _DISTINCT_ERROR).alias(name)
                for name, value in distinct_cols.items()
            ),
        )
    )
    return sessions.selectExpr(
        *_NON_FEATURE_COLUMNS,
        "ln(events) AS size",
        "ln(events / minutes) AS pace",
        "log1p(seconds / greatest(events - 1, 1)) AS pause",
        "double(events = 1) AS single_event",
        "least(products / events, 1) AS product_variety",
        "least(categories / events, 1) AS category_variety",
        "carts / events AS cart_share",
        "purchases / events AS purchase_share",
        "anonymous / events AS anonymous_share",
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label for each session. Ties on `reviewed_at` resolve to bot."""
    valid_labels = labels.filter(F.col("is_bot").isNotNull())
    return valid_labels.groupBy("user_session").agg(
        F.max(F.struct("reviewed_at", "is_bot"))["is_bot"].alias("is_bot")
    )


def compute_bot_scores(
    events: DataFrame, labels: DataFrame, held_out: Column
) -> DataFrame:
    """Predict each session's bot probability. Labels of `held_out` sessions are returned but not used for training."""
    features = build_session_features(events)
    labelled = features.join(get_latest_labels(labels), "user_session", "left")
    sessions = stage(labelled.withColumn("held_out", held_out)).rows
    training_set = sessions.filter(F.col("is_bot").isNotNull() & ~F.col("held_out"))
    scored = with_probability(
        sessions, "bot_score", training_set, _get_feature_columns(features), "is_bot"
    )
    return scored.select(*_NON_FEATURE_COLUMNS, "is_bot", "held_out", "bot_score")


def compute_anomaly_scores(events: DataFrame) -> DataFrame:
    """Compute an unsupervised anomaly score for each session from the tail probabilities of its features.

    A feature's surprisal is the negative log of the fraction of sessions that are at least as extreme in
    the same tail (based on ECOD, Li et al., 2022). `anomaly_score` is the sum of the surprisals, and
    `main_reason` names the largest, such as 'high pace'.
    """
    sessions = stage(build_session_features(events)).rows
    # With a bin width of 0.01, a ratio or log-scaled feature has at most a few thousand distinct values.
    binned = sessions.unpivot(
        list(_NON_FEATURE_COLUMNS), _get_feature_columns(sessions), "feature", "value"
    ).withColumn("value", F.floor(F.col("value") * 100))
    feature_window = Window.partitionBy("feature")
    left_tail, right_tail = (
        F.sum("count").over(feature_window.orderBy(order("value")))
        for order in (F.asc, F.desc)
    )
    surprisals = (
        binned.groupBy("feature", "value")
        .count()
        .select(
            "feature",
            "value",
            F.ln(
                F.sum("count").over(feature_window) / F.least(left_tail, right_tail)
            ).alias("surprise"),
            F.concat(
                F.when(right_tail <= left_tail, "high ").otherwise("low "), "feature"
            ).alias("reason"),
        )
    )
    return (
        lookup(binned, surprisals, ["feature", "value"])
        .groupBy(*_NON_FEATURE_COLUMNS)
        .agg(
            F.sum("surprise").alias("anomaly_score"),
            F.max_by("reason", F.struct("surprise", "reason")).alias("main_reason"),
        )
    )


def _get_feature_columns(sessions: DataFrame) -> list[str]:
    return [name for name in sessions.columns if name not in _NON_FEATURE_COLUMNS]
