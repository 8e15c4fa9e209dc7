"""Queries that run each reader and writer in isolation against the tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from clickrefine.operators.refine import refine
from clickrefine.schema import RAW_COLUMNS
from clickrefine.scratch import new_scratch_path
from clickrefine.sources.cursor import Mark
from clickrefine.sources.datasets import (
    csv_lines,
    raw_events,
    raw_source,
    refined_events,
    saved_time_watermarks,
)
from clickrefine.sources.deliveries import incremental_batches
from clickrefine.sources.marks import WatermarkStore
from clickrefine.sources.tables import raw_table, silver_table


def events_above_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events strictly above the silver load's saved watermark."""
    watermark = (
        WatermarkStore(
            spark,
            new_scratch_path(spark, "marks"),
            saved_time_watermarks(spark, data_dir),
        ).get()
        or Mark()
    )
    return watermark.rows_above(raw_source(spark, data_dir)).select(
        *RAW_COLUMNS, "load_no"
    )


def replaced_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first batch to a raw table, overwrite it with all events, and read it back."""
    raw_df = raw_events(spark, data_dir)
    table = raw_table(spark, new_scratch_path(spark, "raw"))
    table.replace(incremental_batches(raw_df)[0])
    table.replace(raw_df)
    return table.read()


def appended_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch to a raw table without deduplicating events, and read it back."""
    table = raw_table(spark, new_scratch_path(spark, "raw"))
    for batch_df in incremental_batches(raw_events(spark, data_dir)):
        table.append(batch_df)
    return table.read()


def replaced_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first batch to a silver table, overwrite it with all refined events, and read it back."""
    table = silver_table(spark, new_scratch_path(spark, "silver"))
    table.replace(refine(incremental_batches(raw_events(spark, data_dir))[0]))
    table.replace(refined_events(spark, data_dir))
    return table.read()


def appended_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each batch independently, append it to a silver table, and read the table back."""
    table = silver_table(spark, new_scratch_path(spark, "silver"))
    for batch_df in incremental_batches(raw_events(spark, data_dir)):
        table.append(refine(batch_df))
    return table.read()
