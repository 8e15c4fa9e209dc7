"""Helpers for running kernels on executors over size-limited Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrefine.folders import Folder
from clickrefine.llm.kernels.arrays import run_offsets
from clickrefine.scratch import new_scratch_path

# Kernels need tens of bytes of memory per byte of text. A text larger than this limit gets its own batch.
BATCH_BYTES = 1024 * 1024
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]

_initialised_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def sanitised_text() -> Column:
    """Return the `text` column as non-null, valid UTF-8, which the kernels require."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def with_computed_columns(
    df: DataFrame, compute: Callable[..., Columns], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to batches of `inputs`. Only `inputs` are sent to Python."""
    _prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        return _to_record_batch(compute(*columns), arrow_schema).to_struct_array()

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when its result is filtered.
    result = F.arrow_udf(compute_batch, output_schema).asNondeterministic()(*inputs)
    struct_col = unique_column_name(df, "computed")
    columns = {name: F.col(struct_col)[name] for name in output_schema.names}
    return df.withColumn(struct_col, result).withColumns(columns).drop(struct_col)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `transform` to each partition's Arrow batches and cast the columns it yields to `schema`."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(batches: Batches) -> Batches:
        return (
            _to_record_batch(columns, arrow_schema) for columns in transform(batches)
        )

    return df.mapInArrow(transform_partition, schema)


def iter_sorted_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Yield one batch per group from a partition sorted by the integer columns `keys`.

    Unlike `applyInArrow`, this transfers thousands of small groups from the JVM in a single batch.
    """
    slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[name].to_numpy() for name in keys]
        bounds = run_offsets(*key_columns).tolist()
        for start, end in zip(bounds, bounds[1:]):
            key = [column[start] for column in key_columns]
            if slices and key != current_key:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, end - start))
            current_key = key
    if slices:
        yield pa.concat_batches(slices)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if it is not configured, and ship this package to the executors."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if spark.sparkContext in _initialised_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
            )
    path = new_scratch_path(spark, "code")
    folder = Folder(spark, path)
    archive_name = f"{path.rpartition('/')[2]}.zip"
    folder.create(archive_name, buffer.getvalue())
    folder.file_system.deleteOnExit(folder.path)
    spark.sparkContext.addPyFile(f"{path}/{archive_name}")
    _initialised_contexts.add(spark.sparkContext)
