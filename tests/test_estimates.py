"""Tests for sketches and sampling, checked against exact results."""

import math

import numpy as np
import pytest

from clickrefine.analytics import sketches
from clickrefine.analytics.sessions import is_sampled
from clickrefine.quality.queries import approx_hot_keys
from tests.builders import event, make_silver_df, values


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    user_id_ranges = {"a": (1, 300_001), "b": (200_001, 600_001)}
    first_df, second_df = (
        spark.range(*bounds).selectExpr(
            "id AS user_id",
            f"'{name}' AS top_category",
            "date'2024-03-04' AS event_date",
        )
        for name, bounds in user_id_ranges.items()
    )
    events = first_df.union(second_df)
    (overlap,) = sketches.estimate_audience_overlap(events).collect()
    assert overlap[2:] == pytest.approx((600_000, 100_000), abs=0.03 * 600_000)
    daily_sketches = sketches.build_daily_user_sketches(events)
    assert max(map(len, values(daily_sketches, "sketch"))) < 20_000
    assert values(
        sketches.estimate_users_by_period(daily_sketches), "users"
    ) == pytest.approx([300_000] * 3 + [400_000] * 3, rel=0.03)


def test_session_sampling_is_deterministic_across_loads(spark):
    first_df = make_silver_df(spark, [event(user_session=str(n)) for n in range(200)])
    second_df = make_silver_df(
        spark,
        [event("cart", user_session=str(n), user_id=n) for n in reversed(range(200))],
    )
    assert values(first_df.filter(is_sampled()), "user_session") == values(
        second_df.filter(is_sampled()), "user_session"
    )
