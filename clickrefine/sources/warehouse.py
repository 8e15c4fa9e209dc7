"""A silver table in a warehouse with non-nullable columns, unsigned IDs and second-precision timestamps."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickrefine.functions.times import utc
from clickrefine.operators.enrich import truncate_times
from clickrefine.schema import ID_COLUMNS, SILVER_SCHEMA, extend_schema
from clickrefine.sources.cursor import Mark
from clickrefine.sources.jdbc import JdbcTable
from clickrefine.sources.tables import ParquetTable, Transform

# The range of unsigned 32-bit epoch seconds: start inclusive, end exclusive.
WAREHOUSE_TIME_RANGE = ("1970-01-01 00:00:00", "2106-02-07 06:28:16")


def violation_conditions() -> dict[str, Column]:
    """Return the condition for each warehouse constraint violation, most severe first."""
    event_time, (lower_bound, upper_bound) = F.col("event_time"), map(
        utc, WAREHOUSE_TIME_RANGE
    )
    negative_ids = {f"negative_{name}": F.col(name) < 0 for name in ID_COLUMNS}
    return {
        "time_out_of_range": (event_time < lower_bound) | (event_time >= upper_bound),
        **negative_ids,
    }


@dataclass(frozen=True)
class Warehouse:
    """A `Table` that writes valid events to `target` and rejected ones to `quarantine`, with the reason in `outcome`.

    The quarantine is written first, under the batch label, so retrying a load creates no duplicates in either table.
    Reads and counts are delegated to the target.
    """

    target: ParquetTable | JdbcTable
    quarantine: ParquetTable
    schema = SILVER_SCHEMA

    @classmethod
    def around(
        cls, spark: SparkSession, target: ParquetTable | JdbcTable, quarantine_path: str
    ) -> "Warehouse":
        quarantine = ParquetTable(
            spark, quarantine_path, extend_schema(SILVER_SCHEMA, outcome=StringType())
        )
        return cls(replace(target, conversion=truncate_times), quarantine)

    def check(self) -> None:
        self.target.check()

    def exists(self) -> bool:
        return self.target.exists()

    def count(self) -> int:
        return self.target.count()

    def read(self) -> DataFrame:
        return self.target.read()

    def read_above(self, mark: Mark) -> DataFrame:
        return self.target.read_above(mark)

    def read_outcomes(self) -> DataFrame:
        """Return the union of target and quarantined events. Target events have the outcome 'loaded'."""
        return (
            self.read()
            .withColumn("outcome", F.lit("loaded"))
            .unionByName(self.quarantine.read())
        )

    def as_stored(self, rows: DataFrame) -> DataFrame:
        return self.target.as_stored(_filter_valid_rows(rows))

    def ordered_by(self, layout: Transform) -> "Warehouse":
        return replace(self, target=self.target.ordered_by(layout))

    def replace(self, rows: DataFrame) -> int:
        self.quarantine.replace(_filter_rejected_rows(rows))
        return self.target.replace(_filter_valid_rows(rows))

    def append(self, rows: DataFrame, batch: str = "") -> int:
        self.quarantine.append(_filter_rejected_rows(rows), batch)
        return self.target.append(_filter_valid_rows(rows), batch)

    def store_batch(self, rows: DataFrame, start: Mark, end: Mark, full: bool) -> int:
        self.quarantine.store_batch(_filter_rejected_rows(rows), start, end, full)
        return self.target.store_batch(_filter_valid_rows(rows), start, end, full)

    def resumed(self, mark: Mark) -> Mark:
        return self.target.resumed(mark)


def _filter_valid_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.greatest(*violation_conditions().values()))


def _filter_rejected_rows(rows: DataFrame) -> DataFrame:
    outcome = F.coalesce(
        *(
            F.when(condition, reason)
            for reason, condition in violation_conditions().items()
        )
    )
    return rows.withColumn("outcome", outcome).filter(F.col("outcome").isNotNull())
