"""Market basket analysis of product co-occurrence within sessions. No basket size limit is applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.functions.events import has_session, is_action
from clickrefine.operators.cooccurrence import count_cooccurrences
from clickrefine.scratch import Staged, stage


def get_co_purchased_products(events: DataFrame) -> DataFrame:
    """Return product pairs purchased in the same session, with support, confidence in both directions and lift."""
    baskets = _build_baskets(events, "purchase")
    pairs = count_cooccurrences(baskets.rows, ascending=True)
    count_ab = F.col("shared")
    count_a = F.col("item_baskets")
    count_b = F.col("other_baskets")
    return pairs.select(
        F.col("item").alias("product_a"),
        F.col("other").alias("product_b"),
        count_ab.alias("baskets"),
        (count_ab / baskets.row_count).alias("support"),
        (count_ab / count_a).alias("confidence_ab"),
        (count_ab / count_b).alias("confidence_ba"),
        (
            count_ab.cast("double")
            * baskets.row_count
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def get_co_viewed_products(
    events: DataFrame, top_n: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Return the `top_n` most frequently co-viewed products for each product, with their cosine similarity."""
    neighbours = count_cooccurrences(
        _build_baskets(events, "view").rows, min_sessions, top=top_n
    )
    similarity = F.col("shared") / F.sqrt(
        F.col("item_baskets").cast("double") * F.col("other_baskets")
    )
    return neighbours.select(
        F.col("item").alias("product_id"),
        "rank_no",
        F.col("other").alias("other_product_id"),
        F.col("shared").alias("shared_sessions"),
        similarity.alias("similarity"),
    )


def _build_baskets(events: DataFrame, action: str) -> Staged:
    by_session = events.filter(is_action(action) & has_session()).groupBy(
        "user_session"
    )
    return stage(
        by_session.agg(F.collect_set("product_id").alias("items")).select("items")
    )
