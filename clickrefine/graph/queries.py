"""Graph jobs that run on the raw events in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickrefine.graph import shop
from clickrefine.sources.datasets import refined_events


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs that are connected, directly or transitively, by shared sessions."""
    return shop.user_groups(refined_events(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the view transition graph."""
    return shop.central_products(refined_events(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that are browsed together."""
    return shop.browsing_communities(refined_events(spark, data_dir))


def category_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that browsing from each category eventually leads to a purchase."""
    return shop.purchase_chances(refined_events(spark, data_dir))
