"""Conversion funnel, cart abandonment and purchase attribution reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.functions.events import count_action, has_session, has_user, is_action
from clickrefine.functions.times import time_bucket
from clickrefine.operators.joins import asof_join, lookup
from clickrefine.operators.multiset import numbered_copies
from clickrefine.operators.running import TIME_SLICE, running_aggregates
from clickrefine.scratch import stage

WEEK = timedelta(days=7)


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count session-product pairs at each step of the ordered view, cart, purchase funnel, by first view date."""
    keys = ["user_session", "product_id"]
    session_events = events.filter(has_session())
    cart_times = (
        session_events.filter(is_action("cart"))
        .groupBy(*keys)
        .agg(F.collect_set("event_time").alias("carts"))
    )
    step_times = (
        session_events.groupBy(*keys)
        .agg(
            F.min(_event_time_for("view")).alias("viewed_at"),
            F.max(_event_time_for("purchase")).alias("purchased_at"),
        )
        .filter(F.col("viewed_at").isNotNull())
        .join(cart_times, keys, "left")
        .withColumn(
            "carted_at",
            F.array_min(
                F.filter("carts", lambda cart_time: cart_time >= F.col("viewed_at"))
            ),
        )
    )
    daily_counts = step_times.groupBy(
        F.col("viewed_at").cast("date").alias("event_date")
    ).agg(
        F.count("*").alias("viewed"),
        F.count("carted_at").alias("carted"),
        F.count_if(F.col("purchased_at") >= F.col("carted_at")).alias("purchased"),
    )
    return daily_counts.withColumns(
        {
            "cart_rate": F.col("carted") / F.col("viewed"),
            "purchase_rate": F.try_divide("purchased", "carted"),
        }
    )


def find_abandoned_carts(
    events: DataFrame, recovery_window: timedelta = WEEK
) -> DataFrame:
    """Find products left in a cart at session end, with the user's next purchase time if within `recovery_window`."""
    cart_items = (
        events.filter(has_session() & ~is_action("view"))
        .groupBy("user_session", "product_id")
        .agg(
            F.max(F.when(is_action("cart") & has_user(), F.col("user_id"))).alias(
                "user_id"
            ),
            F.max(_event_time_for("cart")).alias("carted_at"),
            count_action("cart").alias("cart_adds"),
            F.max(_event_time_for("remove_from_cart", "purchase")).alias("cleared_at"),
        )
    )
    is_abandoned = F.col("cleared_at").isNull() | (
        F.col("cleared_at") < F.col("carted_at")
    )
    abandoned = stage(cart_items.filter(is_abandoned).drop("cleared_at")).rows
    purchases = events.filter(is_action("purchase") & has_user()).select(
        "user_id", "product_id", F.col("event_time").alias("recovered_at")
    )
    with_next_purchase = asof_join(
        abandoned,
        purchases,
        ["user_id", "product_id"],
        "carted_at",
        "recovered_at",
        forward=True,
        strict=True,
    )
    is_recovered = F.col("recovered_at") <= F.col("carted_at") + recovery_window
    return with_next_purchase.withColumn(
        "recovered_at", F.when(is_recovered, F.col("recovered_at"))
    )


def attribute_purchases(events: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Return each purchase with the count, first and last of the buyer's views of that product within `lookback`.

    To avoid a range join between purchases and views, the cumulative view count is read at both
    bounds of each lookback window. The first view is the first to increment that count in the window.
    """
    keys = ["user_id", "product_id"]
    cumulative_views = stage(
        _compute_cumulative_views(events.filter(has_user()), keys, lookback)
    ).rows
    lookback_windows = (
        cumulative_views.filter(F.col("purchased_at").isNotNull())
        .groupBy(*keys, "purchased_at", "copies")
        .agg(
            F.min("views_so_far").alias("views_before"),
            (F.max("views_so_far") - F.min("views_so_far")).alias("touches"),
            F.max("last_view_at").alias("last_view_at"),
        )
    )
    next_views = cumulative_views.filter(F.col("purchased_at").isNull()).select(
        *keys,
        (F.col("views_so_far") - F.col("copies")).alias("views_before"),
        F.col("at").alias("first_view_at"),
        "first_session",
    )
    touch_columns = ("first_view_at", "last_view_at", "first_session")
    attributed = lookback_windows.join(
        next_views, [*keys, "views_before"], "left"
    ).withColumns(
        {name: F.when(F.col("touches") > 0, F.col(name)) for name in touch_columns}
    )
    return numbered_copies(attributed, F.col("copies"), "copy").select(
        *keys, "purchased_at", "touches", *touch_columns
    )


def _compute_cumulative_views(
    events: DataFrame, keys: list[str], lookback: timedelta
) -> DataFrame:
    """Compute the cumulative view count at each view timestamp and at both bounds of each lookback window."""
    purchases = events.filter(is_action("purchase"))
    purchased_at = F.col("purchased_at")
    # On equal timestamps, sort window start (-1), views (0), then window end (1), so both bounds are inclusive.
    bounds_expr = F.stack(
        F.lit(2), purchased_at - lookback, F.lit(-1), purchased_at, F.lit(1)
    ).alias("at", "turn")
    window_bounds = (
        purchases.groupBy(*keys, F.col("event_time").alias("purchased_at"))
        .agg(F.count("*").alias("copies"))
        .select("*", bounds_expr)
    )
    views = (
        lookup(
            events.filter(is_action("view")),
            purchases.select(*keys).distinct(),
            keys,
            "left_semi",
        )
        .groupBy(*keys, F.col("event_time").alias("at"))
        .agg(F.count("*").alias("copies"), F.min("user_session").alias("first_session"))
        .withColumns(
            {
                "turn": F.lit(0),
                "views_so_far": F.col("copies"),
                "last_view_at": F.col("at"),
            }
        )
    )
    return running_aggregates(
        views.unionByName(window_bounds, allowMissingColumns=True),
        keys,
        slice_no=time_bucket(F.col("at"), TIME_SLICE),
        order=["at", "turn"],
        totals={"views_so_far": F.sum, "last_view_at": F.max},
    ).fillna(0, ["views_so_far"])


def _event_time_for(*actions: str) -> Column:
    return F.when(is_action(*actions), F.col("event_time"))
