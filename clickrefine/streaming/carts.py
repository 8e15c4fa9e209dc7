"""Streaming jobs that track cart additions, removals and purchases by event time, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickrefine.functions.events import action, has_session, has_user, is_action
from clickrefine.functions.times import time_bucket
from clickrefine.operators.joins import lookup
from clickrefine.operators.refine import filter_valid_events
from clickrefine.scratch import Staged, stage
from clickrefine.sources.keyed import KeyedTable, hash_shard
from clickrefine.sources.tables import ParquetTable
from clickrefine.streaming.job import StreamJob
from clickrefine.streaming.ledger import DistinctEventStore


class OpenCarts(StreamJob):
    """Track the products each known user has added and not yet removed or purchased, across sessions.

    A late removal can fall between any two additions, so the state retains each cart item's latest removal or
    purchase and all additions after it. Each micro-batch recomputes the affected cart items, then inserts,
    updates or deletes them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_ddl = "user_id bigint, product_id bigint"
        keys = ["user_id", "product_id"]
        event_ddl = f"{key_ddl}, event_time timestamp_ntz, adds boolean"
        self._moves = KeyedTable(
            spark,
            f"{folder}/moves",
            event_ddl,
            [*keys, "event_time", "adds"],
            hash_shard(keys),
        )
        cart_ddl = f"{key_ddl}, open_adds bigint, first_added_at timestamp_ntz, last_added_at timestamp_ntz"
        self._carts = KeyedTable(spark, f"{folder}/carts", cart_ddl, keys)

    def transform(self, stream: DataFrame) -> DataFrame:
        cart_events_df = filter_valid_events(stream).filter(
            has_user() & ~is_action("view")
        )
        return cart_events_df.select(
            "user_id", "product_id", "event_time", is_action("cart").alias("adds")
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        if self._carts.has_batch(batch_id):
            return
        item_keys = self._carts.keys
        event_time = F.col("event_time")
        incoming = stage(batch_df.distinct())
        stored_df = self._moves.read_matching(incoming, item_keys).withColumn(
            "is_stored", F.lit(True)
        )
        combined_df = incoming.rows.withColumn("is_stored", F.lit(False)).unionByName(
            stored_df
        )
        cart_events = stage(
            combined_df.groupBy(*self._moves.keys).agg(
                F.bool_or("is_stored").alias("is_stored")
            )
        )
        cleared_df = (
            cart_events.rows.filter("NOT adds")
            .groupBy(*item_keys)
            .agg(F.max(event_time).alias("cleared_at"))
        )
        is_active = F.when(F.col("adds"), event_time > F.col("cleared_at")).otherwise(
            event_time == F.col("cleared_at")
        )
        flagged_df = lookup(
            cart_events.rows, cart_events.bounding(cleared_df), item_keys, "left"
        )
        flagged_df = flagged_df.withColumn(
            "matters", F.coalesce(is_active, F.lit(True))
        )
        if not self._moves.has_batch(batch_id):
            self._moves.upsert(
                flagged_df.filter("matters != is_stored"),
                batch_id,
                delete_where=~F.col("matters"),
            )

        open_add_time = F.when(F.col("adds") & F.col("matters"), event_time)
        cart_items_df = flagged_df.groupBy(*item_keys).agg(
            F.count(open_add_time).alias("open_adds"),
            F.min(open_add_time).alias("first_added_at"),
            F.max(open_add_time).alias("last_added_at"),
        )
        self._carts.upsert(
            cart_items_df, batch_id, delete_where=F.col("open_adds") == 0
        )

    def read(self) -> DataFrame:
        return self._carts.read()


class CartConversions(StreamJob):
    """Join cart events to purchases of the same product in the same session at most `within` later.

    Either side may arrive first. A match is appended in the micro-batch where its second event arrives.
    """

    COLUMNS = ("event_time", "event_type", "product_id", "user_session")

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, folder)
        self.within = within
        self._events = DistinctEventStore(spark, f"{folder}/events", self.COLUMNS)
        match_ddl = "user_session string, product_id bigint, carted_at timestamp_ntz, purchased_at timestamp_ntz"
        self._matches = ParquetTable(
            spark, f"{folder}/matches", StructType.fromDDL(match_ddl)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events_df = filter_valid_events(stream).filter(
            has_session() & is_action("cart", "purchase")
        )
        return events_df.withColumn("event_type", action()).select(*self.COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        if self._events.has_batch(batch_id):
            return
        events = stage(self._events.compare(batch_df, margin=self.within))
        # Write the event store last: until it commits, a retried batch recomputes and replaces the same matches.
        self._matches.append(self._new_matches(events), batch_id)
        self._events.record(events.rows, batch_id)

    def read(self) -> DataFrame:
        return self._matches.read()

    def _new_matches(self, events: Staged) -> DataFrame:
        """Join new cart events to all purchases, and stored cart events to new purchases.

        The join key includes a time bucket to reduce skew from long sessions and avoid comparing distant events.
        """
        join_keys = ["user_session", "product_id", "slot", "is_new"]
        bucketed_df = events.rows.withColumn(
            "slot", time_bucket(F.col("event_time"), self.within)
        )
        carts_df = bucketed_df.filter(is_action("cart")).select(
            *join_keys, F.col("event_time").alias("carted_at")
        )
        purchases_df = (
            bucketed_df.filter(is_action("purchase"))
            .withColumn("slot", F.explode(F.array("slot", F.col("slot") - 1)))
            .withColumn(
                "is_new",
                F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("is_new")))),
            )
            .select(*join_keys, F.col("event_time").alias("purchased_at"))
        )
        in_window = F.col("purchased_at").between(
            F.col("carted_at"), F.col("carted_at") + self.within
        )
        return lookup(
            carts_df, events.bounding(purchases_df, factor=4), join_keys
        ).filter(in_window)
