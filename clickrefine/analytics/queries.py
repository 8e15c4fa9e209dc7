"""Entry points that run each report on the raw events in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrefine.analytics import (
    baskets,
    catalog,
    conversion,
    sessions,
    sketches,
    traffic,
    users,
)
from clickrefine.functions.events import has_session
from clickrefine.operators.refine import filter_valid_events
from clickrefine.sources.datasets import raw_events, refined_events
from clickrefine.sources.tables import publish


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time range, actions, products and revenue of each session."""
    return sessions.summarise_sessions(refined_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities and median times between consecutive actions within sessions."""
    return sessions.transitions(refined_events(spark, data_dir))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent session paths through top categories."""
    return sessions.get_top_paths(refined_events(spark, data_dir))


def frequent_browse_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of viewed top categories with at least 1% session support."""
    return sessions.find_frequent_sequences(refined_events(spark, data_dir))


def burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions with bot-like event rates, whether or not they exceed the session cap."""
    return sessions.detect_bursts(refined_events(spark, data_dir, session_cap=None))


def session_sample(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Publish the events of a deterministic 10% session sample and return all sessions with a `sampled` flag."""
    events = refined_events(spark, data_dir).filter(has_session())
    publish(events.filter(sessions.is_sampled()), "sampled_events", tables_dir)
    return events.groupBy("user_session").agg(
        F.count("*").alias("events"), sessions.is_sampled().alias("sampled")
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel from product view to cart to purchase."""
    return conversion.compute_funnel(refined_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abandoned cart items and report whether they were purchased within a week."""
    return conversion.find_abandoned_carts(refined_events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-touch and last-touch views in the week before each purchase."""
    return conversion.attribute_purchases(refined_events(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's events into visits using a 30-minute inactivity timeout."""
    return users.sessionise_visits(refined_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention by weekly cohort."""
    return users.compute_retention(refined_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts over rolling 1-, 7- and 28-day windows."""
    return users.count_active_users(refined_events(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value."""
    return users.compute_rfm_scores(refined_events(spark, data_dir))


def daily_kpis(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Publish the daily KPI table, overwriting any previous version."""
    return publish(
        traffic.compute_daily_metrics(refined_events(spark, data_dir)),
        "daily_kpis",
        tables_dir,
    )


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and sessions by weekday, hour and action, with all subtotals."""
    return traffic.build_traffic_cube(refined_events(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag traffic spikes and drops relative to the median for each hour of day."""
    return traffic.detect_hourly_anomalies(refined_events(spark, data_dir))


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and revenue at every level of the category tree."""
    return catalog.rollup_category_tree(refined_events(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each top category."""
    return catalog.get_best_sellers(refined_events(spark, data_dir))


def brand_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of weekly revenue per top category."""
    return catalog.compute_brand_shares(refined_events(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price validity intervals per product. Crawler sessions are included because their prices are valid."""
    return catalog.build_price_intervals(
        refined_events(spark, data_dir, session_cap=None)
    )


def brand_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events missing a brand, filled with the product's last known brand."""
    return catalog.backfill_brands(filter_valid_events(raw_events(spark, data_dir)))


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of cart rate to price for each top category."""
    return catalog.compute_cart_rate_slopes(refined_events(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs purchased in the same session."""
    return baskets.get_co_purchased_products(refined_events(spark, data_dir))


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-viewed products for each product."""
    return baskets.get_co_viewed_products(refined_events(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Publish daily user sketches per top category and merge them to estimate distinct users per period."""
    daily_sketches = sketches.build_daily_user_sketches(refined_events(spark, data_dir))
    return sketches.estimate_users_by_period(
        publish(daily_sketches, "daily_user_sketches", tables_dir)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per top category and action."""
    return sketches.estimate_price_quantiles(refined_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of top categories."""
    return sketches.estimate_audience_overlap(refined_events(spark, data_dir))
