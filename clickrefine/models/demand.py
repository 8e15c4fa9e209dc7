"""Product view forecasting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.functions.events import is_action
from clickrefine.scratch import stage

BASELINE_DAYS = 28
# Age at which a day has half the weight of the most recent day. Weights keep decaying but never reach zero.
HALF_WEIGHT_DAYS = 28


def forecast_views(events: DataFrame, cutoff: date, horizon_days: int = 7) -> DataFrame:
    """Return actual, flat baseline and forecast daily views per top category, starting at `cutoff`.

    The forecast is the shop-wide median for the weekday multiplied by the category's share of views. Both are
    recency-weighted over all days before the cutoff. The median is robust to outliers such as sales or outages,
    and pooling across categories gives small ones a stable weekly seasonality.
    """
    age_days = F.datediff(F.lit(cutoff), "event_date")
    weight = F.when(
        age_days > 0, F.ceil(1e6 / (1 + (age_days / HALF_WEIGHT_DAYS) ** 2))
    )
    weighted_views = F.sum(weight.cast("double") * F.col("views"))
    daily_views = stage(
        events.filter(is_action("view"))
        .groupBy("top_category", "event_date")
        .agg(F.count("*").alias("views")),
        weighted_views=weighted_views,
    )
    history = daily_views.rows.filter(age_days > 0)
    category_stats = history.groupBy("top_category").agg(
        (
            F.sum(F.when(age_days <= BASELINE_DAYS, F.col("views")).otherwise(0))
            / BASELINE_DAYS
        ).alias("baseline_views"),
        (weighted_views / (daily_views.measures["weighted_views"] or 1)).alias("share"),
    )
    weekday_medians = (
        history.groupBy("event_date")
        .agg(F.sum("views").alias("views"))
        .groupBy(F.dayofweek("event_date").alias("weekday"))
        .agg(F.percentile("views", 0.5, weight).alias("usual_views"))
    )
    forecast_dates = F.sequence(
        F.lit(cutoff), F.lit(cutoff + timedelta(days=horizon_days - 1))
    )
    return (
        category_stats.withColumn("event_date", F.explode(forecast_dates))
        .join(
            F.broadcast(weekday_medians),
            F.dayofweek("event_date") == F.col("weekday"),
            "left",
        )
        .join(daily_views.rows, ["top_category", "event_date"], "left")
        .select(
            "top_category",
            "event_date",
            F.zeroifnull("views").alias("actual_views"),
            "baseline_views",
            F.coalesce(F.col("share") * F.col("usual_views"), "baseline_views").alias(
                "forecast_views"
            ),
        )
    )
