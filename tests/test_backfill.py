"""Test which tables backfills scan and how they handle edge-case rows."""

from datetime import timedelta

import pytest

from clickrefine.functions.times import utc
from clickrefine.operators.refine import refine
from clickrefine.plans.maintenance import backfill, expected_silver
from clickrefine.sources.cursor import Mark
from clickrefine.sources.tables import raw_table, silver_table
from tests.builders import at, event, make_raw_df, make_silver_df
from tests.comparison import assert_rows, count_scans

WATERMARK = Mark(value=str(at()))


@pytest.fixture
def silver(spark, tmp_path):
    return silver_table(spark, str(tmp_path / "silver"))


def test_backfill_inserts_edge_case_rows_and_rerun_scans_only_silver(
    spark, silver, tmp_path, executed_plans
):
    raw = raw_table(spark, str(tmp_path / "raw"))
    event_with_nulls = event(brand=None, price=None, user_id=None, user_session=None)
    late_events = [event_with_nulls, event_with_nulls, event("view", at(days=-1))]
    rejected_events = [
        event(event_time=None),
        event(product_id=None),
        *[event(user_session="crawler")] * 4,
    ]
    raw.append(make_raw_df(spark, [event_with_nulls, *late_events, *rejected_events]))
    silver.append(
        make_silver_df(spark, [event_with_nulls, event(user_session="crawler")])
    )
    expected = expected_silver(raw, silver, WATERMARK, session_cap=3)
    inserted = backfill(raw, silver, WATERMARK, session_cap=3, expected=expected)
    assert_rows(inserted.rows, make_silver_df(spark, late_events).collect())

    executed_plans.clear()
    assert (
        backfill(raw, silver, WATERMARK, session_cap=3, expected=expected).row_count
        == 0
    )
    assert [count_scans(table.path, executed_plans) for table in (raw, silver)] == [
        0,
        1,
    ]


def test_backfill_rejects_expected_rows_built_with_different_settings(spark, silver):
    raw_df = make_raw_df(spark, [])
    expected = expected_silver(raw_df, silver, WATERMARK)
    assert backfill(raw_df, silver, WATERMARK, expected=expected).row_count == 0
    for overrides in (
        {"mark": Mark()},
        {"session_cap": 1},
        {"lookback": timedelta(days=1)},
    ):
        with pytest.raises(ValueError, match="another mark"):
            backfill(
                raw_df, silver, **{"mark": WATERMARK, **overrides}, expected=expected
            )


def test_backfill_handles_stored_date_after_year_9999(spark, silver):
    far_future_timestamp = "+10000-01-01 00:00:00"
    raw_df = make_raw_df(spark, [event()]).withColumn(
        "event_time", utc(far_future_timestamp)
    )
    silver.append(refine(raw_df, session_cap=None))
    assert backfill(raw_df, silver, Mark(value=far_future_timestamp)).row_count == 0
