"""Table locations and load settings for an installation, read from a TOML file."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from clickrefine.operators.enrich import truncate_times
from clickrefine.plans.history import RunLog
from clickrefine.plans.ingest import QUARANTINE_SCHEMA
from clickrefine.plans.loads import dropped_sessions
from clickrefine.plans.retention import summary_table
from clickrefine.schema import RAW_SCHEMA, SESSION_CAP, SILVER_SCHEMA
from clickrefine.sources.cursor import WATERMARK_EXPRESSION, WATERMARK_NAME, Mark
from clickrefine.sources.jdbc import Database, JdbcTable
from clickrefine.sources.keyed import KeyedTable
from clickrefine.sources.marks import WatermarkStore
from clickrefine.sources.tables import ParquetTable, Table, raw_table, silver_table
from clickrefine.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Installation:
    """The tables and settings of a raw-to-silver pipeline, with load state stored under `state_dir`."""

    spark: SparkSession
    raw: Table
    silver: Table
    state_dir: str
    session_cap: int = SESSION_CAP
    mark_name: str = WATERMARK_NAME
    mark_expression: str = WATERMARK_EXPRESSION

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Installation":
        """Load the [raw], [silver] and [load] sections of a TOML file. Unknown settings raise an error."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        raw_conf = dict(config["raw"])
        extra_columns = raw_conf.pop("extra_columns", "")
        schema = StructType(
            RAW_SCHEMA.fields
            + (StructType.fromDDL(extra_columns).fields if extra_columns else [])
        )
        return cls(
            spark,
            raw=(
                _database_table(spark, schema, **raw_conf)
                if "url" in raw_conf
                else raw_table(spark, schema=schema, **raw_conf)
            ),
            silver=_build_silver_table(spark, **config["silver"]),
            **config["load"],
        )

    @property
    def marks(self) -> WatermarkStore:
        return WatermarkStore(self.spark, f"{self.state_dir}/marks")

    @property
    def runs(self) -> RunLog:
        return RunLog(self.spark, f"{self.state_dir}/runs")

    @property
    def quarantine(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.state_dir}/quarantine", QUARANTINE_SCHEMA
        )

    @property
    def dropped_sessions(self) -> ParquetTable:
        return dropped_sessions(self.spark, f"{self.state_dir}/dropped_sessions")

    @property
    def summary(self) -> KeyedTable:
        return summary_table(self.spark, f"{self.state_dir}/summary")

    def current_mark(self) -> Mark:
        return self.marks.get(self.mark_name) or Mark(
            self.mark_name, self.mark_expression
        )


def _build_silver_table(
    spark: SparkSession,
    *,
    whole_seconds: bool = False,
    unfit_path: str = "",
    **options: Any,
) -> Table:
    """Build the silver table. If `unfit_path` is set, enforce warehouse types and quarantine rejected events there."""
    table = (
        _database_table(spark, SILVER_SCHEMA, **options)
        if "url" in options
        else silver_table(spark, **options)
    )
    if unfit_path:
        return Warehouse.around(spark, table, unfit_path)
    return replace(table, conversion=truncate_times) if whole_seconds else table


def _database_table(
    spark: SparkSession,
    schema: StructType,
    *,
    url: str,
    table: str,
    create_options: str = "",
    column_types: Mapping[str, str] | None = None,
    options: Mapping[str, object] | None = None,
    secrets: Mapping[str, str] | None = None,
    **connection_options: Any,
) -> JdbcTable:
    """Build a JDBC table. `secrets` maps JDBC options, such as the password, to environment variable names."""
    properties = {option: str(value) for option, value in (options or {}).items()}
    for option, env_var in (secrets or {}).items():
        if env_var not in os.environ:
            raise ValueError(
                f"Set the environment variable {env_var}: it holds the {option} for {table}."
            )
        properties[option] = os.environ[env_var]
    database = Database(spark, url, properties, **connection_options)
    return JdbcTable(database, table, schema, create_options, column_types=column_types)
