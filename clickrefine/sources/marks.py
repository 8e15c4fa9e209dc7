"""Persist high watermarks between runs."""

import json
from dataclasses import astuple, dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from clickrefine.folders import Folder
from clickrefine.operators.ranking import top_per_group
from clickrefine.schema import build_schema
from clickrefine.sources.cursor import WATERMARK_NAME, Mark

_SCHEMA = build_schema(
    hwm_name=StringType(),
    hwm_expression=StringType(),
    hwm_value=StringType(),
    batch_id=LongType(),
)


def latest_watermarks(history_df: DataFrame) -> DataFrame:
    """Return the latest record for each watermark. After a rewind, this may not be its maximum value."""
    return top_per_group(history_df, ["hwm_name"], [F.desc("batch_id")], 1).drop(
        "rank_no"
    )


@dataclass(frozen=True)
class WatermarkStore:
    """A JSON table under `path` with one single-row file per saved watermark.

    `inherited` is an external, read-only watermark history with the same columns as `history`. It is
    the fallback for watermarks that this store has not saved yet.
    """

    spark: SparkSession
    path: str
    inherited: DataFrame | None = None

    def get(self, name: str = WATERMARK_NAME) -> Mark | None:
        """Return the current watermark, or None if it has never been saved."""
        folder = self._folder(name)
        if file_names := folder.names():
            record = json.loads(folder.read(file_names[-1]))
        elif self.inherited is not None:
            inherited_df = self.inherited.filter(F.col("hwm_name") == name).to(_SCHEMA)
            record = inherited_df.orderBy(F.desc("batch_id")).first()
        else:
            record = None
        return Mark(*(record[column] for column in _SCHEMA.names)) if record else None

    def save(self, watermark: Mark) -> None:
        """Save `watermark` as the current one. Fails if its batch has already been saved."""
        row = json.dumps(dict(zip(_SCHEMA.names, astuple(watermark))))
        self._folder(watermark.name).create(
            f"{watermark.batch_id:019d}.json", f"{row}\n"
        )

    def history(self) -> DataFrame:
        """Return all records in this store: hwm_name, hwm_expression, hwm_value (as a string) and batch_id."""
        return self.spark.read.json(self.path, _SCHEMA, recursiveFileLookup=True)

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/mark-{quote(name, safe='')}")
