"""Builders for small test datasets."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrefine.operators.refine import refine
from clickrefine.schema import ARRIVAL_SCHEMA, RAW_COLUMNS

NOON = datetime(2024, 3, 4, 12)
HEADER = ",".join(RAW_COLUMNS)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from `NOON`, which falls on a Monday."""
    return NOON + timedelta(**offset)


def event(
    event_type: str | None = "view",
    event_time: datetime | None = NOON,
    **changes: object,
) -> dict:
    """Build a raw event with valid defaults, overriding the columns in `changes`."""
    defaults = {
        "product_id": 1,
        "category_id": 5,
        "category_code": "toys.blocks",
        "brand": "acme",
        "price": 2.5,
        "user_id": 7,
        "user_session": "s",
        "load_no": 1,
    }
    return {"event_time": event_time, "event_type": event_type, **defaults, **changes}


def record(product_id: object = 1, event_time: object = NOON) -> str:
    """Build a CSV event line matching the columns in `HEADER`."""
    return f"{event_time},view,{product_id},5,toys.blocks,acme,2.5,7,s{product_id}"


def raw_arrow(events: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(events), to_arrow_schema(ARRIVAL_SCHEMA))


def make_raw_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(raw_arrow(events), ARRIVAL_SCHEMA)


def make_silver_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return refine(make_raw_df(spark, events), session_cap=None)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def values(df: DataFrame, column: str) -> list:
    return sorted(row[0] for row in df.select(column).collect())
