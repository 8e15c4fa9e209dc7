"""Streaming event deduplication."""

from pyspark.sql import DataFrame, SparkSession

from clickrefine.functions.events import action
from clickrefine.operators.refine import refine
from clickrefine.streaming.job import StreamJob
from clickrefine.streaming.ledger import DistinctEventStore

DEDUP_KEYS = ("event_time", "event_type", "product_id", "user_id", "user_session")


class FirstCopies(StreamJob):
    """Store the first occurrence of each valid event, no matter how late it or its duplicates arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._events = DistinctEventStore(spark, f"{folder}/events", DEDUP_KEYS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            refine(stream, session_cap=None)
            .withColumn("event_type", action())
            .select(*DEDUP_KEYS)
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        if not self._events.has_batch(batch_id):
            self._events.record(self._events.compare(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._events.read()
