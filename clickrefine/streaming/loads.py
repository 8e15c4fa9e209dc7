"""Streaming ingestion into the raw and silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from clickrefine.operators.refine import refine, filter_valid_events
from clickrefine.plans.ingest import CheckedFiles
from clickrefine.schema import RAW_SCHEMA, SESSION_CAP, extend_schema
from clickrefine.sources.csv import EventFiles, locate_lines
from clickrefine.sources.tables import raw_table, silver_table
from clickrefine.streaming.job import StreamJob, read_text_stream


class FileIngest(StreamJob):
    """Append each incoming event file to a raw table exactly once. Invalid files are logged and skipped entirely."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.raw = raw_table(
            spark, f"{folder}/raw", extend_schema(RAW_SCHEMA, file_name=StringType())
        )

    def watch(self, input_dir: str, max_files: int | None = None) -> DataFrame:
        if max_files is not None:
            raise ValueError(
                "A bound on the files of a micro-batch could separate a file's parts from its header."
            )
        return read_text_stream(self.spark, input_dir)

    def transform(self, stream: DataFrame) -> DataFrame:
        return locate_lines(stream)

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        if not self.raw.has_batch(batch_id):
            records_df = CheckedFiles(EventFiles.from_scan(batch_df)).records()
            self.raw.append(
                records_df.withColumnRenamed("base_name", "file_name"), batch_id
            )

    def read(self) -> DataFrame:
        return self.raw.read()


class SilverFeed(StreamJob):
    """Refine incoming raw events, including late ones, into the silver table.

    The session cap is applied per load, so the result does not depend on how loads are grouped
    into micro-batches, provided that no load is split across micro-batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, session_cap: int = SESSION_CAP
    ):
        super().__init__(spark, folder)
        self.session_cap = session_cap
        self.silver = silver_table(spark, f"{folder}/silver")

    def watch(self, input_dir: str, max_files: int | None = None) -> DataFrame:
        if max_files is not None:
            raise ValueError(
                "A bound on the files of a micro-batch could split a load, and let its crawlers in."
            )
        return super().watch(input_dir)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream)

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        if not self.silver.has_batch(batch_id):
            self.silver.append(
                refine(batch_df, self.session_cap, cap_within=["load_no"]), batch_id
            )

    def read(self) -> DataFrame:
        return self.silver.read()
