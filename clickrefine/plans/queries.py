"""Entry points that run the loads and merges on the tables in a data directory.

Each run writes its tables to a new directory under the shared checkpoint directory and returns the data
read back from them. Incremental jobs replay the raw table's history by load number.
"""

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickrefine.plans.dimensions import ProductDimension, UserProfiles
from clickrefine.plans.history import RunLog
from clickrefine.plans.maintenance import (
    backfill,
    expected_silver,
    layout_report,
    reconcile,
)
from clickrefine.scratch import new_scratch_path
from clickrefine.sources.cursor import Mark
from clickrefine.sources.datasets import (
    csv_lines,
    raw_events,
    raw_source,
    refined_events,
    saved_time_watermarks,
)
from clickrefine.sources.deliveries import incremental_batches, snapshots
from clickrefine.sources.marks import WatermarkStore
from clickrefine.sources.tables import (
    ParquetTable,
    literal_rows,
    raw_table,
    silver_table,
)
from clickrefine.sources.warehouse import Warehouse

LOOKBACK = timedelta(hours=72)


def silver_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refined events and report, per date, whether the files are sorted."""
    silver = silver_table(spark, new_scratch_path(spark, "silver"))
    silver.replace(refined_events(spark, data_dir))
    return layout_report(silver).drop("file_count")


def product_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch into the product dimension and return the final table."""
    products = ProductDimension(spark, new_scratch_path(spark, "products"))
    for batch in incremental_batches(raw_events(spark, data_dir)):
        products.merge(batch)
    return products.read()


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch and return the user profiles. The second batch is replayed to exercise idempotency."""
    profiles = UserProfiles(spark, new_scratch_path(spark, "users"))
    batches = incremental_batches(raw_events(spark, data_dir))
    for index in (0, 1, 1, 2):
        profiles.merge(batches[index], f"delivery-{index}")
    return profiles.read()


class InjectedFailure(Exception):
    """Raised to simulate a load failure."""


class _FailingWatermarkStore(WatermarkStore):
    def save(self, mark: Mark) -> None:
        raise InjectedFailure("stopped before saving the mark")


def _new_target(
    spark: SparkSession, seed_watermarks: DataFrame | None = None
) -> tuple[ParquetTable, WatermarkStore]:
    base_dir = new_scratch_path(spark, "load")
    return silver_table(spark, f"{base_dir}/silver"), WatermarkStore(
        spark, f"{base_dir}/marks", seed_watermarks
    )
