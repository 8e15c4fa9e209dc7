"""Sales, price and brand reports for the product catalogue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrefine.functions.categories import depth, path_prefixes
from clickrefine.functions.events import count_action, has_price, is_action, sum_revenue
from clickrefine.functions.times import time_bucket, week_start
from clickrefine.operators.joins import asof_join, lookup
from clickrefine.operators.ranking import top_per_group
from clickrefine.operators.running import TIME_SLICE, running_aggregates
from clickrefine.scratch import stage

# Below this log-price variance, the regression slope would only reflect rounding error.
MIN_PRICE_VARIANCE = 1e-9


def rollup_category_tree(events: DataFrame) -> DataFrame:
    """Aggregate events, purchases, distinct products and revenue at every node of the category tree."""
    product_metrics = events.groupBy("category_code", "product_id").agg(
        F.count("*").alias("events"),
        count_action("purchase").alias("purchases"),
        sum_revenue().alias("revenue"),
    )
    return (
        product_metrics.withColumn(
            "node", F.explode(path_prefixes(F.col("category_code")))
        )
        .groupBy("node")
        .agg(
            depth(F.col("node")).alias("depth"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            F.count_distinct("product_id").alias("products"),
            F.sum("revenue").alias("revenue"),
        )
    )


def get_best_sellers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most purchased products per top category, breaking ties by most views, then lowest ID."""
    product_metrics = events.groupBy("top_category", "product_id").agg(
        count_action("purchase").alias("purchases"),
        count_action("view").alias("views"),
        sum_revenue().alias("revenue"),
    )
    order_by = [F.desc("purchases"), F.desc("views"), "product_id"]
    ranked = top_per_group(
        product_metrics.filter(F.col("purchases") > 0),
        ["top_category"],
        order_by,
        top_n,
    )
    return ranked.select(
        "top_category", "rank_no", "product_id", "purchases", "views", "revenue"
    )


def compute_brand_shares(events: DataFrame) -> DataFrame:
    """Compute each brand's share of weekly revenue per top category, along with its previous week's share."""
    market_keys = ["week_start", "top_category"]
    brand_sales = stage(
        events.filter(is_action("purchase") & has_price())
        .withColumns(
            {
                "week_start": week_start(F.col("event_date")),
                "brand": F.lower(F.trim("brand")),
            }
        )
        .groupBy(*market_keys, "brand")
        .agg(F.count("*").alias("purchases"), F.sum("price").alias("revenue"))
    ).rows
    market_totals = brand_sales.groupBy(*market_keys).agg(
        F.sum("revenue").alias("market_revenue")
    )
    previous_week = (
        Window.partitionBy("top_category", "brand")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        lookup(brand_sales, market_totals, market_keys)
        .select(
            *brand_sales.columns,
            (F.col("revenue") / F.col("market_revenue")).alias("revenue_share")
        )
        .withColumn("previous_share", F.max("revenue_share").over(previous_week))
    )


def build_price_intervals(events: DataFrame) -> DataFrame:
    """Build contiguous price validity intervals per product, using the highest price when timestamps tie."""
    start = F.col("valid_from")
    bucket = time_bucket(start, TIME_SLICE)
    price_points = (
        events.filter(has_price())
        .groupBy("product_id", F.col("event_time").alias("valid_from"))
        .agg(F.max("price").alias("price"))
        .withColumn("previous", F.struct(start, "price"))
    )
    changes = stage(
        running_aggregates(
            price_points,
            ["product_id"],
            bucket,
            [start],
            {"previous": F.max},
            exclusive=True,
        )
        .select(
            "product_id",
            start,
            start.alias("valid_to"),
            "price",
            F.col("previous.price").alias("previous_price"),
        )
        .filter(~F.col("price").eqNullSafe(F.col("previous_price")))
    ).rows
    return running_aggregates(
        changes,
        ["product_id"],
        -bucket,
        [start.desc()],
        {"valid_to": F.min},
        exclusive=True,
    )


def backfill_brands(events: DataFrame) -> DataFrame:
    """Return events missing a brand, filled with the product's last known brand. `events` may be raw rows."""
    has_brand = F.coalesce("brand", F.lit("")) != ""
    unbranded = events.filter(~has_brand).select(
        "event_time", "product_id", "user_session"
    )
    branded = events.filter(has_brand).select(
        "product_id", F.col("event_time").alias("source_time"), "brand"
    )
    filled = asof_join(unbranded, branded, ["product_id"], "event_time", "source_time")
    return filled.select(*unbranded.columns, "brand", "source_time").fillna(
        {"brand": ""}
    )


def compute_cart_rate_slopes(events: DataFrame) -> DataFrame:
    """Regress daily product cart rate on log price, mean-centred per product, for each top category."""
    product_keys = ["top_category", "product_id"]
    daily_product_metrics = (
        events.filter(has_price() & is_action("view", "cart"))
        .groupBy(*product_keys, "event_date")
        .agg(
            F.try_divide(count_action("cart"), count_action("view")).alias("cart_rate"),
            F.ln(F.avg(F.when(is_action("view"), F.col("price")))).alias("log_price"),
        )
        .filter(F.col("cart_rate").isNotNull())
        .withColumn(
            "markup",
            F.col("log_price")
            - F.avg("log_price").over(Window.partitionBy(*product_keys)),
        )
    )
    return daily_product_metrics.groupBy("top_category").agg(
        F.count("*").alias("cells"),
        F.avg("cart_rate").alias("mean_cart_rate"),
        F.when(
            F.var_pop("markup") >= MIN_PRICE_VARIANCE,
            F.regr_slope("cart_rate", "markup"),
        ).alias("slope"),
    )
