"""Table-backed deduplication state for streaming jobs that must not drop late events.

Without a watermark, Spark's state store would keep every event on the executors indefinitely and
send all duplicates of a hot key to one task. A date-partitioned table avoids both problems: duplicates
are aggregated before the shuffle, and each micro-batch reads only the date partitions it needs.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickrefine.operators.copies import aggregate_duplicates
from clickrefine.schema import RAW_SCHEMA
from clickrefine.sources.tables import raw_table


class DistinctEventStore:
    """Store distinct combinations of the given raw `columns`, which must include a non-null event_time."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self._columns = list(columns)
        self._table = raw_table(
            spark, path, StructType([RAW_SCHEMA[name] for name in columns])
        )

    def has_batch(self, batch_id: str) -> bool:
        return self._table.has_batch(batch_id)

    def compare(
        self, events_df: DataFrame, margin: timedelta = timedelta(0)
    ) -> DataFrame:
        """Union `events_df` with stored events on dates within `margin`, deduplicate, and add an `is_new` flag."""
        combined_df = events_df.select(*self._columns).withColumn("is_new", F.lit(True))
        if self._table.exists():
            stored_df = self._table.read_partitions(_dates_near(events_df, margin))
            combined_df = combined_df.unionByName(
                stored_df.withColumn("is_new", F.lit(False))
            )
        # Use an aggregation because Spark may push an anti join below the deduplication step.
        return aggregate_duplicates(
            combined_df, self._columns, F.bool_and("is_new").alias("is_new")
        )

    def record(self, flagged_df: DataFrame, batch_id: str) -> None:
        """Append the events that `compare` flagged as new."""
        self._table.append(flagged_df.filter("is_new"), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


def _dates_near(events_df: DataFrame, margin: timedelta) -> list[date]:
    """Collect the distinct dates within `margin` of any event. The size depends on date range, not event count."""
    time = F.col("event_time")
    dates_df = events_df.select(
        F.explode(
            F.sequence((time - margin).cast("date"), (time + margin).cast("date"))
        )
    )
    return [row[0] for row in dates_df.distinct().collect()]
