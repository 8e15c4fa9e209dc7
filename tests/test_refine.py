import math
from datetime import date, datetime

import pytest

from clickrefine.operators import enrich
from clickrefine.operators.refine import refine
from clickrefine.schema import SILVER_SCHEMA
from clickrefine.sources.datasets import refined_events
from tests.builders import event, make_raw_df, values
from tests.comparison import assert_rows, explain_plan


def test_event_type_filter_ignores_case_but_not_whitespace(spark):
    event_types = [
        "view",
        "PURCHASE",
        "Remove_From_Cart",
        " view",
        "cart ",
        "refund",
        "",
        None,
    ]
    valid_df = refine(make_raw_df(spark, map(event, event_types)))
    assert values(valid_df, "event_type") == ["PURCHASE", "Remove_From_Cart", "view"]


def test_invalid_events_do_not_count_towards_session_cap(spark):
    events = [
        event(),
        event(),
        event("refund"),
        event(product_id=None),
        event(event_time=None),
    ]
    assert refine(make_raw_df(spark, events), session_cap=2).count() == 2


@pytest.mark.parametrize(
    ("path", "levels"),
    [
        ("home.kitchen.kettle", ("home", "kitchen")),
        ("toys", ("toys", None)),
        (".lamp", ("", "lamp")),
        ("a..c", ("a", "")),
        ("", ("", None)),
        (None, (None, None)),
    ],
)
def test_category_levels(spark, path, levels):
    result = enrich.split_category(make_raw_df(spark, [event(category_code=path)]))
    assert_rows(result.select("top_category", "sub_category"), [levels])


def test_calendar_columns_use_utc_and_start_week_on_sunday(spark):
    timestamps = [
        datetime(2019, 10, 6),
        datetime(2019, 10, 5, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30),
    ]
    silver = refine(make_raw_df(spark, [event("view", ts) for ts in timestamps]))
    expected = [
        (date(2019, 10, 6), 0, 1),
        (date(2019, 10, 5), 23, 7),
        (date(2024, 3, 10), 2, 1),
    ]
    assert_rows(silver.select("event_date", "event_hour", "day_of_week"), expected)


def test_only_nulls_are_filled(spark):
    null_fields = dict.fromkeys(
        ["category_id", "category_code", "brand", "price", "user_id", "user_session"]
    )
    edge_case_event = event(
        product_id=2, price=float("nan"), user_id=-1, category_id=2000000000000000001
    )
    silver = refine(make_raw_df(spark, [event(**null_fields), edge_case_event]))
    filled, unchanged = silver.orderBy("product_id").collect()
    assert silver.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SILVER_SCHEMA
    ]
    assert filled[3:11] == (0, "", "", "", "", 0.0, 0, "")
    assert math.isnan(unchanged.price)
    assert (unchanged.user_id, unchanged.category_id) == (-1, 2000000000000000001)


def test_timestamps_are_truncated_to_seconds_before_and_after_epoch(spark):
    events = make_raw_df(
        spark,
        [
            event("view", datetime(year, 12, 31, 23, 59, 59, 999_999))
            for year in (1969, 2023)
        ],
    )
    expected = [datetime(year, 12, 31, 23, 59, 59) for year in (1969, 2023)]
    assert values(enrich.truncate_times(events), "event_time") == expected


def test_refine_avoids_shuffle_and_prunes_unused_columns(spark, shop_dir):
    plan = explain_plan(refined_events(spark, shop_dir).select("product_id"))
    assert "Exchange" not in plan
    assert "brand" not in plan
    assert "IsNotNull(product_id)" in plan
