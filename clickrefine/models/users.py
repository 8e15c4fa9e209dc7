"""Purchase propensity scoring and user segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.functions.events import count_action, has_user
from clickrefine.models.classifier import with_probability
from clickrefine.scratch import stage

RECENCY_HALF_LIFE_DAYS = 3
_ACTIVITY = ("views", "carts", "purchases", "active_days")


def purchase_scores(
    events: DataFrame, cutoff: date, horizon: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the purchase probability and actual outcome over the next `horizon` for each user seen before `cutoff`.

    The model is trained as of one horizon earlier, so its labels only use data from before the cutoff.
    """
    daily_activity = stage(_daily_activity(events)).rows
    training_set = _features_as_of(daily_activity, cutoff - horizon, horizon)
    feature_cols = [name for name in training_set.columns if name.startswith("log_")]
    scored = with_probability(
        _features_as_of(daily_activity, cutoff, horizon),
        "score",
        training_set,
        feature_cols,
        "bought",
    )
    return scored.select("user_id", "past_purchases", "bought", "score")


def cluster_users(events: DataFrame, num_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Cluster users with k-means on their standardised, log-scaled activity counts.

    Users with identical counts become one weighted point, which shrinks the training set by orders of magnitude.
    """
    users = stage(
        _daily_activity(events)
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in _ACTIVITY)),
        **{
            name: F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in _ACTIVITY
        },
    )
    points = stage(
        users.rows.groupBy(*_ACTIVITY).count().sortWithinPartitions(*_ACTIVITY)
    )
    if points.row_count < 2:
        return users.rows.withColumn("segment", F.lit(0))
    scaled = [
        (F.log1p(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in users.measures.items()
    ]
    features = array_to_vector(F.array(*scaled)).alias("features")
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=0.01,
        weightCol="count",
        predictionCol="segment",
    )
    return (
        kmeans.fit(points.rows.select(features, "count"))
        .transform(users.rows.select("*", features))
        .drop("features")
    )


def _daily_activity(events: DataFrame) -> DataFrame:
    return (
        events.filter(has_user())
        .groupBy("user_id", "event_date")
        .agg(
            count_action("view").alias("views"),
            count_action("cart").alias("carts"),
            count_action("purchase").alias("purchases"),
            F.lit(1).alias("active_days"),
        )
    )


def _features_as_of(
    daily_activity: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build each user's features from activity before `cutoff`, and the `bought` label from the following `horizon`."""
    age_days = F.datediff(F.lit(cutoff), "event_date")

    def before_cutoff(value: Column) -> Column:
        return F.when(age_days > 0, value)

    decay = F.pow(0.5, age_days / RECENCY_HALF_LIFE_DAYS)
    by_user = daily_activity.filter(age_days > -horizon.days).groupBy("user_id")
    return by_user.agg(
        F.sum(before_cutoff(F.col("purchases"))).alias("past_purchases"),
        F.bool_or((age_days <= 0) & (F.col("purchases") > 0)).alias("bought"),
        F.ln(F.min(before_cutoff(age_days))).alias("log_days_away"),
        *(
            F.log1p(F.sum(before_cutoff(F.col(name)))).alias(f"log_{name}")
            for name in _ACTIVITY
        ),
        *(
            F.log1p(F.sum(before_cutoff(decay * F.col(name)))).alias(
                f"log_recent_{name}"
            )
            for name in _ACTIVITY
        ),
    ).filter(F.col("past_purchases").isNotNull())
