"""High watermarks for tracking the progress of incremental table reads."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WATERMARK_NAME = "events_hwm"
WATERMARK_EXPRESSION = "event_time"


@dataclass(frozen=True)
class Mark:
    """A high watermark: the maximum value of a SQL `expression` that the reader `name` has read.

    `value` is Spark's string representation, so one store supports timestamps, dates and numbers. It is None
    before the first load. `batch_id` increments with each save.
    """

    name: str = WATERMARK_NAME
    expression: str = WATERMARK_EXPRESSION
    value: str | None = None
    batch_id: int = 0

    @property
    def next_batch(self) -> str:
        """The label of the batch that starts at this watermark. It is stable across retries."""
        return f"{self.name}-{self.batch_id + 1}"

    def moved_to(self, value: str | None) -> "Mark":
        return replace(self, value=value, batch_id=self.batch_id + 1)

    def moved_back(self, lookback: timedelta) -> "Mark":
        """Return this timestamp watermark rewound by `lookback`, with the same `batch_id`."""
        if self.value is None:
            return self
        timestamp = datetime.fromisoformat(self.value)
        return replace(
            self,
            value=(
                str(timestamp - lookback)
                if timestamp - datetime.min >= lookback
                else None
            ),
        )

    def rows_above(self, df: DataFrame) -> DataFrame:
        """Return the rows strictly above the watermark, or all rows if it has no value."""
        if self.value is None:
            return df
        if self.expression == "event_time" and "event_date" in df.columns:
            # Spark cannot skip row groups on a TIMESTAMP_NTZ filter, but it can prune date partitions.
            df = df.filter(F.col("event_date") >= F.lit(self.value).cast("date"))
        return df.filter(F.expr(self.expression) > self._literal(df))

    def rows_not_above(self, df: DataFrame) -> DataFrame:
        """Return the rows that incremental reads will skip: those with a null value or one at or below the watermark."""
        watermark_col = F.expr(self.expression)
        return df.filter(watermark_col.isNull() | (watermark_col <= self._literal(df)))

    def _literal(self, df: DataFrame) -> Column:
        # Cast the literal to the expression's type to allow predicate pushdown.
        return F.lit(self.value).cast(df.selectExpr(self.expression).schema[0].dataType)
