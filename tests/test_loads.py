"""Tests for the silver load using Parquet tables and embedded database tables."""

import dataclasses
import uuid
from unittest.mock import patch

import pytest
from clickrefine.operators.enrich import truncate_times
from clickrefine.plans.dimensions import ProductDimension, UserProfiles
from clickrefine.plans.maintenance import backfill, compact, reconcile, reset
from clickrefine.plans.rehearsal import rehearse
from clickrefine.schema import ARRIVAL_SCHEMA
from clickrefine.sources.marks import WatermarkStore
from clickrefine.sources.tables import ParquetTable, raw_table, silver_table
from tests.builders import HEADER, at, event, make_raw_df, record, values
from tests.comparison import assert_rows


@pytest.fixture
def marks(spark, tmp_path):
    return WatermarkStore(spark, str(tmp_path / "marks"))


@pytest.fixture
def in_files(spark, tmp_path):
    return raw_table(spark, str(tmp_path / "raw"), ARRIVAL_SCHEMA), silver_table(
        spark, str(tmp_path / "silver")
    )


@pytest.fixture(params=["in_files", "in_database"])
def tables(request):
    return request.getfixturevalue(request.param)


def views_at(spark, *hours, **overrides):
    return make_raw_df(
        spark, [event(event_time=at(hours=hour), **overrides) for hour in hours]
    )


def test_rehearse_loads_ordered_events_without_data_loss(spark, tmp_path, marks):
    csv_path = tmp_path / "events.csv"
    csv_path.write_text(
        "\n".join([HEADER, *(record(n, at(seconds=n)) for n in range(10_000))])
    )
    raw = raw_table(spark, str(tmp_path / "raw"))
    silver = silver_table(spark, str(tmp_path / "silver"))
    assert rehearse(str(csv_path), raw, silver, marks) == (10_000, 10_000, 0)
    assert len(silver.folders()) == 2


def test_late_and_replayed_batches_do_not_overwrite_newer_product_attributes(
    spark, tmp_path
):
    products = ProductDimension(spark, str(tmp_path))
    newer_batch = views_at(spark, 2, price=9.0, brand="")
    older_batch = views_at(spark, 1, price=50.0, brand="old")
    for batch in (newer_batch, older_batch, older_batch):
        products.merge(batch)
    assert_rows(
        products.read(), [(1, at(hours=1), at(hours=2), 5, "toys.blocks", "old", 9.0)]
    )


def test_profile_merge_is_idempotent_after_partial_failure(spark, tmp_path):
    profiles = UserProfiles(spark, str(tmp_path))
    original_append = ParquetTable.append

    def fail_on_sessions(table, *args):
        if table.path.endswith("counted_sessions"):
            raise InterruptedError
        return original_append(table, *args)

    with patch.object(ParquetTable, "append", fail_on_sessions), pytest.raises(
        InterruptedError
    ):
        profiles.merge(views_at(spark, 0), "first")
    profiles.merge(views_at(spark, 0), "first")
    profiles.merge(views_at(spark, 1, event_type="purchase"), "second")
    assert_rows(profiles.read(), [(7, at(), at(hours=1), 2, 1, 1, 2.5)])
