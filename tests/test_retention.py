"""Tests for data expiry and user erasure."""

from unittest.mock import patch

import pytest

from clickrefine.plans.maintenance import layout_report
from clickrefine.plans.retention import (
    ErasureResult,
    erase_users,
    expire,
    summary_table,
    totals_by_tier,
)
from clickrefine.sources.tables import ParquetTable, raw_table, silver_table
from tests.builders import at, event, make_df, make_raw_df, make_silver_df, values
from tests.comparison import assert_rows, count_scans, count_shuffles

MONDAY, TUESDAY = at().date(), at(days=1).date()


@pytest.fixture
def silver(spark, tmp_path):
    return silver_table(spark, str(tmp_path / "silver"))


def test_expiry_counts_events_exactly_once_after_partial_failure(
    spark, silver, tmp_path
):
    summary = summary_table(spark, str(tmp_path / "summary"))
    silver.append(
        make_silver_df(spark, [event(), event("PURCHASE"), event("cart", at(hours=12))])
    )
    recent_files = silver.read_partitions([TUESDAY]).inputFiles()
    with patch.object(
        ParquetTable, "replace_partitions", side_effect=OSError
    ), pytest.raises(OSError):
        expire(silver, summary, TUESDAY)
    silver.append(make_silver_df(spark, [event(), event("purchase", price=-1.0)]))
    for _ in range(2):
        expire(silver, summary, TUESDAY)
    expected = [
        (MONDAY, 1, "summary", 2, 0, 0, 2, 2.5),
        (TUESDAY, 1, "silver", 0, 1, 0, 0, 0),
    ]
    assert_rows(totals_by_tier(silver, summary), expected)
    assert silver.read().inputFiles() == recent_files


def test_erasure_preserves_file_sort_order_without_shuffling_events(
    spark, silver, tmp_path, written_plans
):
    raw = raw_table(spark, str(tmp_path / "raw"))
    events = [event("view", at(minutes=-n), user_id=n % 3 + 1) for n in range(30)]
    raw.append(make_raw_df(spark, events))
    silver.append(make_silver_df(spark, [*events, event(user_id=None)]))
    written_plans.clear()
    result = erase_users(raw, silver, make_df(spark, "user_id int", [[1]]))
    assert (result.raw_rows, result.silver_rows) == (10, 11)
    assert count_shuffles("brand", written_plans) == 0
    assert_rows(
        layout_report(silver).select("row_count", "out_of_order", "file_count"),
        [(20, 0, 1)],
    )


def test_erasure_scans_each_table_once_to_search_and_once_to_rewrite(
    spark, silver, tmp_path, executed_plans
):
    raw = raw_table(spark, str(tmp_path / "raw"))
    events = [event(), event(user_id=None), event(user_id=8)]
    raw.append(make_raw_df(spark, events))
    silver.append(make_silver_df(spark, events))
    erase_users(raw, silver, make_df(spark, "user_id int", [[7]]))
    assert [count_scans(table.path, executed_plans) for table in (raw, silver)] == [
        2,
        2,
    ]


def test_erasure_is_noop_without_tables_or_requests(spark, silver, tmp_path):
    raw = raw_table(spark, str(tmp_path / "raw"))
    assert erase_users(
        raw, silver, make_df(spark, "user_id int", [[7]])
    ) == ErasureResult(0, 0, [])
    raw.append(make_raw_df(spark, [event(), event(user_id=None)]))
    assert erase_users(raw, silver, make_df(spark, "user_id int", [])) == ErasureResult(
        0, 0, []
    )
