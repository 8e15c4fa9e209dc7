"""Read the input tables of a data directory with explicit schemas.

Each table is stored at `<data_dir>/<name>.parquet` as a Parquet file, a directory of them, or a `ParquetTable`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickrefine.operators.refine import refine
from clickrefine.schema import ARRIVAL_SCHEMA, SESSION_CAP
from clickrefine.sources.tables import ParquetTable


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw events, each with the number of the load that ingested it."""
    return _read(spark, data_dir, "raw_events", ARRIVAL_SCHEMA)


def raw_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `raw_events` for watermark filtering, including `event_date` if the table is partitioned by date."""
    return _scan(spark, data_dir, "raw_events", ARRIVAL_SCHEMA)


def refined_events(
    spark: SparkSession, data_dir: str, session_cap: int | None = SESSION_CAP
) -> DataFrame:
    """Return the silver rows that a full load of the raw events would write."""
    return refine(raw_events(spark, data_dir), session_cap)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the CSV event files pending ingestion."""
    return _read(
        spark,
        data_dir,
        "csv_lines",
        "file_name string, line_no bigint, line_text string",
    )


def saved_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the watermark history for all readers of the raw events."""
    schema = "hwm_name string, hwm_expression string, hwm_value timestamp_ntz, batch_id bigint"
    return _read(spark, data_dir, "hwm_store", schema)


def saved_time_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `saved_watermarks` with every expression set to event_time, the only raw timestamp column."""
    return saved_watermarks(spark, data_dir).withColumn(
        "hwm_expression", F.lit("event_time")
    )


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually assigned bot labels for sessions."""
    schema = "user_session string, is_bot boolean, reviewed_at timestamp_ntz"
    return _read(spark, data_dir, "session_labels", schema)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return _scan(spark, data_dir, name, schema).select(*schema.names)


def _scan(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    table = ParquetTable(spark, f"{data_dir}/{name}.parquet", schema)
    return (
        table.scan()
        if table.exists()
        else spark.read.schema(schema).parquet(table.path)
    )
