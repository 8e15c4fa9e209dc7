"""Product and user dimension tables, updated incrementally from batches of raw events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrefine.functions.events import (
    count_action,
    has_session,
    has_user,
    sum_revenue,
    session_key,
)
from clickrefine.operators.refine import filter_valid_events
from clickrefine.schema import RAW_SCHEMA, TEXT_COLUMNS
from clickrefine.scratch import stage, temporary_stages
from clickrefine.sources.keyed import KeyedTable

_SEEN_AGGREGATES = {"first_seen": F.min, "last_seen": F.max}
_SEEN_COLUMNS = "first_seen timestamp_ntz, last_seen timestamp_ntz"


class ProductDimension:
    """Dimension table with the latest known category, brand and price of each product.

    Each attribute is stored as a (seen_at, value) struct, and a merge keeps the maximum. Late events
    therefore never overwrite newer values, and merges are idempotent and independent of batch order.
    """

    ATTRIBUTES = ("category_id", "category_code", "brand", "price")

    def __init__(self, spark: SparkSession, path: str):
        attrs_ddl = ", ".join(
            f"{name} struct<seen_at: timestamp_ntz, value: {RAW_SCHEMA[name].dataType.simpleString()}>"
            for name in self.ATTRIBUTES
        )
        self._table = KeyedTable(
            spark,
            path,
            f"product_id bigint, {_SEEN_COLUMNS}, {attrs_ddl}",
            ["product_id"],
        )

    @temporary_stages()
    def merge(self, raw: DataFrame) -> None:
        # Pre-aggregate to the few attribute combinations per product, because max over structs requires a sort.
        updates = (
            filter_valid_events(raw)
            .groupBy("product_id", *self.ATTRIBUTES)
            .agg(
                *(
                    agg_func("event_time").alias(name)
                    for name, agg_func in _SEEN_AGGREGATES.items()
                )
            )
            .withColumns({name: _timestamped_value(name) for name in self.ATTRIBUTES})
        )
        self._table.accumulate(
            updates, {**_SEEN_AGGREGATES, **dict.fromkeys(self.ATTRIBUTES, F.max)}
        )

    def read(self) -> DataFrame:
        return self._table.read().withColumns(
            {name: F.col(name)["value"] for name in self.ATTRIBUTES}
        )


def _timestamped_value(name: str) -> Column:
    has_value = F.col(name) != "" if name in TEXT_COLUMNS else F.col(name).isNotNull()
    return F.when(
        has_value,
        F.struct(F.col("last_seen").alias("seen_at"), F.col(name).alias("value")),
    )


class UserProfiles:
    """Lifetime totals for each identified user.

    Totals are additive, so each batch has an ID and is applied only once. A second table tracks the
    sessions already counted for each user, so a session that spans batches is not double-counted.
    """

    def __init__(self, spark: SparkSession, path: str):
        totals_ddl = "events bigint, sessions bigint, purchases bigint, revenue double"
        self._profiles = KeyedTable(
            spark,
            f"{path}/profiles",
            f"user_id bigint, {_SEEN_COLUMNS}, {totals_ddl}",
            ["user_id"],
        )
        self._counted = KeyedTable(
            spark,
            f"{path}/counted_sessions",
            "user_id bigint, user_session string",
            ["user_id", "user_session"],
        )

    @temporary_stages()
    def merge(self, raw: DataFrame, batch_id: str) -> None:
        """Merge a batch into the profiles. A failed batch must be retried before merging another."""
        if self._counted.has_batch(batch_id):
            return
        incoming = stage(
            filter_valid_events(raw)
            .filter(has_user())
            .groupBy("user_id", session_key().alias("user_session"))
            .agg(
                *(
                    agg_func("event_time").alias(name)
                    for name, agg_func in _SEEN_AGGREGATES.items()
                ),
                F.count("*").alias("events"),
                count_action("purchase").alias("purchases"),
                sum_revenue().alias("revenue"),
            )
        )
        counted = self._counted.read_matching(incoming, self._counted.keys).withColumn(
            "counted", F.lit(True)
        )
        is_new = (has_session() & F.col("counted").isNull()).cast("long")
        sessions = stage(
            incoming.rows.join(counted, self._counted.keys, "left").withColumn(
                "sessions", is_new
            )
        ).rows
        if not self._profiles.has_batch(batch_id):
            sum_aggregates = dict.fromkeys(
                ("events", "sessions", "purchases", "revenue"), F.sum
            )
            self._profiles.accumulate(
                sessions, {**_SEEN_AGGREGATES, **sum_aggregates}, batch_id
            )
        self._counted.upsert(sessions.filter(F.col("sessions") == 1), batch_id)

    def read(self) -> DataFrame:
        return self._profiles.read()
