"""Streaming session alerts and incremental sessionization of user visits."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickrefine.functions.events import count_action, has_user, session_key
from clickrefine.operators.refine import filter_valid_events
from clickrefine.operators.visits import VISIT_GAP, number_visits, visit_time_bucket
from clickrefine.schema import SESSION_CAP
from clickrefine.scratch import stage
from clickrefine.sources.keyed import KeyedTable
from clickrefine.sources.tables import ParquetTable
from clickrefine.streaming.job import StreamJob

ALERT_THRESHOLDS = (100, 1000, SESSION_CAP)
_DAY = timedelta(days=1)


class SessionAlerts(StreamJob):
    """Emit one alert per session and threshold, at the first load where the valid event count exceeds it.

    Totals accumulate across loads and never expire. Loads must arrive complete and in order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Sequence[int] = ALERT_THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self.thresholds = list(thresholds)
        self._totals = KeyedTable(
            spark,
            f"{folder}/totals",
            "user_session string, events bigint",
            ["user_session"],
        )
        alert_schema = StructType.fromDDL(
            "user_session string, threshold int, load_no int, events bigint"
        )
        self._alerts = ParquetTable(spark, f"{folder}/alerts", alert_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream).select(
            session_key().alias("user_session"), "load_no"
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        if self._totals.has_batch(batch_id):
            return
        load_counts = stage(
            batch_df.groupBy("user_session", "load_no").agg(F.count("*").alias("added"))
        )
        stored_df = self._totals.read_matching(
            load_counts, ["user_session"]
        ).withColumnRenamed("events", "added")
        increments_df = load_counts.rows.unionByName(
            stored_df, allowMissingColumns=True
        )
        load_window = Window.partitionBy("user_session").orderBy(
            F.asc_nulls_first("load_no")
        )
        total = F.col("events")
        threshold = F.col("threshold")
        alerts_df = (
            increments_df.withColumn("events", F.sum("added").over(load_window))
            .withColumn("threshold", F.explode(F.lit(self.thresholds)))
            .filter(
                F.col("load_no").isNotNull()
                & (total - F.col("added") <= threshold)
                & (threshold < total)
            )
        )
        # Write the totals last: until they commit, a retried batch recomputes and replaces the same alerts.
        self._alerts.append(alerts_df, batch_id)
        self._totals.upsert(
            increments_df.groupBy("user_session").agg(F.sum("added").alias("events")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class LiveVisits(StreamJob):
    """Track each known user's visits, including open ones. A late event may extend a visit or merge two.

    Spark's `session_window` does not support update mode and shuffles each user's events to one task. Instead,
    each micro-batch is pre-aggregated into short intervals, which are merged with those users' stored visits.
    Visits are partitioned by start date, so a batch reads only nearby dates, plus the few visits that last
    longer than a day.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = VISIT_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        visit_ddl = "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint, purchases bigint"
        is_short = F.col("ended_at") <= F.col("started_at") + _DAY
        shard = F.when(is_short, F.expr("string(date(started_at))")).otherwise("long")
        self._visits = KeyedTable(
            spark,
            f"{folder}/visits",
            visit_ddl,
            ["user_id", "started_at", "ended_at"],
            shard,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid_events(stream)
            .filter(has_user())
            .select("user_id", "event_time", "event_type")
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        if self._visits.has_batch(batch_id):
            return
        incoming = stage(
            batch_df.groupBy("user_id", visit_time_bucket(self.gap)).agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
                F.count("*").alias("events"),
                count_action("purchase").alias("purchases"),
            )
        )
        scan_bounds = [
            F.col("started_at") - self.gap - _DAY,
            F.col("ended_at") + self.gap,
        ]
        scan_dates = F.sequence(*(bound.cast("date") for bound in scan_bounds)).cast(
            "array<string>"
        )
        stored_df = self._visits.read_matching(
            incoming, ["user_id"], F.array_append(scan_dates, "long")
        )
        intervals_df = incoming.rows.unionByName(stored_df, allowMissingColumns=True)
        is_stored = F.col("slot").isNull()
        merged_df = (
            number_visits(intervals_df, self.gap)
            .groupBy("user_id", "visit_no")
            .agg(
                F.expr(
                    "struct(min(started_at) AS started_at, max(ended_at) AS ended_at) AS new_span"
                ),
                F.collect_list(
                    F.when(is_stored, F.struct("started_at", "ended_at"))
                ).alias("old_spans"),
                F.sum("events").alias("events"),
                F.sum("purchases").alias("purchases"),
                F.bool_or(~is_stored).alias("changed"),
            )
        )
        changes_df = merged_df.filter("changed").select(
            "*", F.inline(F.array_union(F.array("new_span"), "old_spans"))
        )
        self._visits.upsert(
            changes_df,
            batch_id,
            delete_where=F.struct("started_at", "ended_at") != F.col("new_span"),
        )

    def read(self) -> DataFrame:
        return self._visits.read()
