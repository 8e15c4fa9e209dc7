"""Windowed streaming aggregations, maintained in Spark's state store and upserted into tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrefine.functions.events import action, sum_prices, is_action
from clickrefine.functions.times import utc
from clickrefine.operators.ranking import top_per_group
from clickrefine.operators.refine import filter_valid_events
from clickrefine.scratch import stage
from clickrefine.sources.keyed import KeyedTable
from clickrefine.streaming.job import StreamJob


class HourlyTraffic(StreamJob):
    """Count events and sum their prices per UTC hour and action.

    An hourly window closes once an earlier micro-batch contains an event `lateness` past the window's end.
    Its state is then evicted and late events for it are dropped. Spark applies a new watermark one micro-batch
    late; `catch_up` ends with an empty micro-batch, so the window is already closed on the next run.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, lateness: str = "24 hours"):
        super().__init__(spark, folder)
        self.lateness = lateness
        counts_ddl = (
            "hour_start timestamp_ntz, event_type string, events bigint, amount double"
        )
        keys = ["hour_start", "event_type"]
        self._counts = KeyedTable(
            spark, f"{folder}/counts", counts_ddl, keys, _month("hour_start")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        event_time = F.col("event_time")
        hour_start = event_time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
            hours=F.hour(event_time)
        )
        # Watermarks require TimestampType and start at the epoch. Clamp earlier times so they aren't immediately late.
        seconds = F.greatest((event_time - utc("1970-01-01")).cast("long"), F.lit(0))
        return (
            filter_valid_events(stream)
            .withColumns(
                {
                    "instant": F.timestamp_seconds(seconds),
                    "hour_start": hour_start,
                    "event_type": action(),
                }
            )
            .withWatermark("instant", self.lateness)
            .groupBy(F.window("instant", "1 hour"), "hour_start", "event_type")
            .agg(F.count("*").alias("events"), sum_prices().alias("amount"))
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        updates = stage(batch_df.drop("window"))
        if updates.row_count:
            self._counts.upsert(updates.rows)

    def read(self) -> DataFrame:
        return self._counts.read()


class TrendingProducts(StreamJob):
    """Rank the most viewed products per sliding window. Late views are counted, so windows never close.

    Counts only increase, so a window's new top N must come from its previous top N or from products
    whose count just changed. No other counts need to be reread.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        top_n: int = 5,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self.count = top_n
        self.length = length
        self.slide = slide
        ranking_ddl = (
            "window_start timestamp_ntz, rank_no int, product_id bigint, views bigint"
        )
        keys = ["window_start", "rank_no"]
        self._ranking = KeyedTable(
            spark, f"{folder}/ranking", ranking_ddl, keys, _month("window_start")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid_events(stream)
            .filter(is_action("view"))
            .select(
                F.window("event_time", self.length, self.slide)["start"].alias(
                    "window_start"
                ),
                "product_id",
            )
            .groupBy("window_start", "product_id")
            .agg(F.count("*").alias("views"))
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_top_n = stage(self._leaders(batch_df))
        candidates_df = batch_top_n.rows.unionByName(
            self._ranking.read_matching(batch_top_n, ["window_start"])
        )
        latest_counts_df = candidates_df.groupBy("window_start", "product_id").agg(
            F.max("views").alias("views")
        )
        self._ranking.upsert(self._leaders(latest_counts_df))

    def read(self) -> DataFrame:
        return self._ranking.read()

    def _leaders(self, counts_df: DataFrame) -> DataFrame:
        return top_per_group(
            counts_df, ["window_start"], [F.desc("views"), "product_id"], self.count
        )


def _month(timestamp_col: str) -> Column:
    return F.trunc(F.col(timestamp_col).cast("date"), "month")
