"""Column expressions for classifying and aggregating events. They apply to both raw and silver rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrefine.schema import ACTIONS


def action() -> Column:
    """Return the lowercase event type. Whitespace is not trimmed, so ' view' does not match 'view'."""
    # Nearly all event types are already lowercase, and comparing is much cheaper than converting.
    return F.expr(f"if(event_type IN {ACTIONS}, event_type, lower(event_type))")


def is_action(*event_types: str) -> Column:
    return action().isin(*event_types)


def is_valid() -> Column:
    """Check whether the event has a timestamp, a product ID and an accepted type. The result is never null."""
    has_required_fields = F.expr(
        "event_time IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL"
    )
    return has_required_fields & is_action(*ACTIONS)


def session_key() -> Column:
    """Return the session grouping key. All events without a session share the key ''."""
    return F.expr("coalesce(user_session, '')")


def has_session() -> Column:
    return F.expr("user_session != ''")


def has_user() -> Column:
    """Check whether the user is identified. Null, 0 and negative IDs are placeholders."""
    return F.expr("user_id > 0")


def has_price() -> Column:
    """Check whether the price is finite and positive. Spark sorts NaN above infinity, so NaN is rejected too."""
    return F.expr("price > 0 AND price < double('Infinity')")


def count_action(event_type: str) -> Column:
    """Count the events of the given type."""
    return F.count_if(is_action(event_type))


def sum_prices(condition: Column | None = None) -> Column:
    """Sum the valid prices of events matching `condition`, returning 0 if none qualify."""
    is_included = has_price() if condition is None else condition & has_price()
    return F.sum(F.when(is_included, F.col("price")).otherwise(0.0))


def sum_revenue() -> Column:
    """Sum the valid prices of purchases, returning 0 if none qualify."""
    return sum_prices(is_action("purchase"))
