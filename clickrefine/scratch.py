"""Stage intermediate results in the cluster's shared checkpoint directory.

Jobs materialize DataFrames there when they are reused or built iteratively. Staging truncates the
lineage, survives executor loss, and provides size statistics for choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from clickrefine.folders import Folder

BROADCAST_BYTES = 64 * 1024 * 1024
# Unlike Snappy, zstd also compresses random string keys, which make up most of an event.
COMPRESSION = "zstd"
# Rows take about 15 times as much space during a sort as in a Parquet file.
SORTABLE_SPLIT_BYTES = 32 * 1024 * 1024
_WORD_BYTES = 8
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_in_block: ContextVar[list[Folder] | None] = ContextVar(
    "staged_in_block", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clickrefine-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def broadcast_limit(spark: SparkSession) -> int:
    """Return `BROADCAST_BYTES`, capped by the session's broadcast join threshold if one is set."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return BROADCAST_BYTES
    return min(BROADCAST_BYTES, spark._jconf.autoBroadcastJoinThreshold())


@dataclass(frozen=True)
class Staged:
    """A DataFrame read back from the checkpoint directory, with the metrics observed during its write."""

    rows: DataFrame
    row_count: int
    size_bytes: int
    measures: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= broadcast_limit(self.rows.sparkSession)

    def renamed(self, *columns: str) -> "Staged":
        """Return a copy with the columns renamed."""
        return replace(self, rows=self.rows.toDF(*columns))

    def narrowed(self, *columns: str) -> "Staged":
        """Select a subset of the columns. The recorded size remains an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def bounding(self, rows: DataFrame, factor: int = 1) -> "Staged":
        """Stage derived `rows` whose count and size are known to be at most `factor` times this result's.

        If that bound is within the broadcast limit, skip the write and use the bound as their size.
        """
        bounded = Staged(rows, self.row_count * factor, self.size_bytes * factor, {})
        return bounded if bounded.fits_broadcast else stage(rows)

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if its size is within the broadcast limit."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


def stage(rows: DataFrame, **measures: Column) -> Staged:
    """Materialize `rows` in the checkpoint directory, computing the `measures` aggregates in the same pass."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    columns = (F.col("`{}`".format(name.replace("`", "``"))) for name in rows.columns)
    row_bytes = sum(
        (
            _estimate_bytes(column, field.dataType)
            for column, field in zip(columns, rows.schema)
        ),
        _WORD_BYTES,
    )
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count("*").alias("_rows"),
        F.sum(F.lit(row_bytes)).alias("_bytes"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    with _shuffle_cleanup_enabled(spark):
        observed_df.write.parquet(path, compression=COMPRESSION)
    _defer_cleanup(Folder(spark, path))
    metrics = observation.get
    return Staged(
        rows=spark.read.schema(rows.schema).parquet(path),
        row_count=metrics["_rows"],
        size_bytes=metrics["_bytes"] or 0,
        measures={name: metrics[name] for name in measures},
    )


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the directories that `stage` wrote within this block. Also usable as a decorator.

    Intended for jobs that write their output to storage: a DataFrame that reads staged rows cannot outlive the block.
    """
    staged_folders: list[Folder] = []
    token = _staged_in_block.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for folder in staged_folders:
            folder.file_system.delete(folder.path, True)


def stage_with_cleanup(build: Callable[[], DataFrame]) -> Staged:
    """Stage the DataFrame returned by `build`, then delete any intermediate results it staged."""
    with temporary_stages():
        staged = stage(build())
        folder = _staged_in_block.get().pop()
    _defer_cleanup(folder)
    return staged


@contextmanager
def sortable_splits(spark: SparkSession, file_by_file: bool = False) -> Iterator[None]:
    """Temporarily limit input splits to what a task can sort in memory, and to one file each if `file_by_file`."""
    split_bytes = min(SORTABLE_SPLIT_BYTES, spark._jconf.filesMaxPartitionBytes())
    settings = [
        "spark.sql.files.maxPartitionBytes",
        *(["spark.sql.files.openCostInBytes"] if file_by_file else []),
    ]
    previous_values = {setting: spark.conf.get(setting, None) for setting in settings}
    for setting in settings:
        spark.conf.set(setting, split_bytes)
    try:
        yield
    finally:
        for setting, value in previous_values.items():
            if value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, value)


def _defer_cleanup(folder: Folder) -> None:
    """Delete `folder` when the enclosing `temporary_stages` block exits, or on application exit if there is none."""
    if (staged_folders := _staged_in_block.get()) is not None:
        staged_folders.append(folder)
    else:
        folder.file_system.deleteOnExit(folder.path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session configures it explicitly."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's uncompressed size as one word plus any variable-length payload."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            _WORD_BYTES,
        )
    if isinstance(data_type, ArrayType) and isinstance(
        width := _estimate_bytes(value[0], data_type.elementType), int
    ):
        payload_bytes = F.array_size(value).cast("long") * width
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    else:
        return _WORD_BYTES
    return F.coalesce(payload_bytes, F.lit(0)) + _WORD_BYTES
