"""Queries that train and apply the models on the tables in a data directory.

Each supervised model holds out some labels from training and returns them alongside its
predictions, so accuracy can be evaluated from the result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrefine.models import demand, products, recommendations, sessions, users
from clickrefine.sources.datasets import refined_events, session_labels

# Models that predict future behaviour are trained on events before this date.
BACKTEST_CUTOFF = date(2024, 3, 25)


def bot_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's bot probability. Session keys starting with 0 to 3 are held out."""
    events = refined_events(spark, data_dir, session_cap=None)
    return sessions.compute_bot_scores(
        events, session_labels(spark, data_dir), F.col("user_session").rlike("^[0-3]")
    )


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's anomaly score and the reason for it."""
    return sessions.compute_anomaly_scores(
        refined_events(spark, data_dir, session_cap=None)
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return each known user's purchase probability for the week starting at `cutoff`."""
    return users.purchase_scores(refined_events(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by browsing, cart and purchase activity."""
    return users.cluster_users(refined_events(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Recommend ten new products to each user active before `cutoff`."""
    return recommendations.recommend(refined_events(spark, data_dir), cutoff)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Forecast daily views per top category for the week starting at `cutoff`."""
    return demand.forecast_views(refined_events(spark, data_dir), cutoff)


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a top category for every product. Product ids divisible by five are held out."""
    return products.predict_categories(
        refined_events(spark, data_dir), F.col("product_id") % 5 == 0
    )


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each viewed product, for use in similarity search."""
    return products.embed_products(refined_events(spark, data_dir))
