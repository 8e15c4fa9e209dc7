"""Stream sources and the base class for checkpointed, exactly-once streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickrefine.schema import ARRIVAL_SCHEMA
from clickrefine.scratch import temporary_stages


def read_event_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream raw events from Parquet files in `folder` and its subdirectories.

    If `max_files` is set, a backlog is processed oldest first in micro-batches of that many files.
    """
    rate_limit = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(folder)
    )


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from text files in `folder` and its subdirectories."""
    return spark.readStream.option("recursiveFileLookup", True).text(folder)


class StreamJob(ABC):
    """Base class for streaming jobs. Output tables and the checkpoint are under `folder`, on shared storage.

    After a failure, Spark replays the unfinished micro-batch with the same batch ID. Each job's `store`
    must be idempotent so that a replay leaves committed data unchanged.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def watch(self, input_dir: str, max_files: int | None = None) -> DataFrame:
        """Return the source stream for `input_dir`. `max_files` limits how much is replayed after a failure."""
        return read_event_stream(self.spark, input_dir, max_files)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update the job's tables with one micro-batch of `transform`'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job. `trigger` takes the arguments of `DataStreamWriter.trigger`."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    @temporary_stages()
    def _on_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        # The query ID is stable for the lifetime of the checkpoint, and epoch IDs are unique within a checkpoint.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.store(batch_df, f"{query_id}-{epoch_id}")
