"""Tests for ties and boundary conditions in each exact report, using small inputs and hand-computed results."""

import math

import pytest

from clickrefine.analytics import baskets, catalog, conversion, sessions, traffic, users
from clickrefine.graph.shop import user_groups
from clickrefine.operators.clean import session_sizes
from clickrefine.quality import lateness, profiling, rejections
from tests.builders import at, event, make_df, make_raw_df, make_silver_df
from tests.comparison import assert_rows

NAN = float("nan")
EPSILON = {"microseconds": 1}


@pytest.fixture
def raw(spark):
    return lambda *events: make_raw_df(spark, events)


@pytest.fixture
def silver(spark):
    return lambda *events: make_silver_df(spark, events)


def day(offset: int):
    return at(days=offset).date()


def category_view_events(session: str, *categories: str) -> list[dict]:
    return [
        event("view", at(minutes=n), user_session=session, category_code=code)
        for n, code in enumerate(categories)
    ]


def test_session_entry_and_exit_break_ties_by_lowest_product_id(silver):
    end_time = at(hours=1)
    events = silver(
        *(event(product_id=product) for product in (5, 3)),
        event("purchase", end_time, product_id=9),
        event("purchase", end_time, product_id=8, price=NAN),
        event(user_session=None),
    )
    assert_rows(
        sessions.summarise_sessions(events),
        [("s", at(), end_time, 2, 0, 0, 2, 4, 3, 8, 2.5)],
    )


def test_transitions_break_timestamp_ties_by_funnel_order(silver):
    events = silver(
        event("cart"),
        event(),
        event(user_session="t"),
        event("cart", at(seconds=3), user_session="t"),
    )
    expected = [
        ("start", "view", 2, 1, None),
        ("view", "cart", 2, 1, 1.5),
        ("cart", "end", 2, 1, None),
    ]
    assert_rows(sessions.transitions(events), expected)


def test_top_paths_collapse_consecutive_duplicates_and_break_ties_lexicographically(
    silver,
):
    purchase = event("purchase", user_session="1", category_code=None)
    events = silver(
        *category_view_events("1", "b", "", "b.x", "a"),
        purchase,
        *category_view_events("2", "a", "b"),
        *category_view_events("3", ""),
    )
    assert_rows(sessions.get_top_paths(events), [(1, "a>b", 1, 0), (2, "b>a", 1, 1)])


def test_sequences_require_strictly_increasing_timestamps(silver):
    events = silver(
        *category_view_events("1", "a", "b", "a"),
        *category_view_events("2", "a"),
        *category_view_events("2", "b"),
    )
    assert_rows(
        sessions.find_frequent_sequences(events),
        [(pattern, 1, 0.5) for pattern in ("a.b", "a.a", "b.a", "a.b.a")],
    )


def test_burst_window_excludes_event_exactly_one_minute_earlier(silver):
    def make_session(session_id, seconds):
        return [
            event(user_session=session_id),
            *[event("view", at(seconds=seconds), user_session=session_id)] * 19,
        ]

    bursts = sessions.detect_bursts(
        silver(*make_session("fast", 59.5), *make_session("slow", 60))
    )
    assert_rows(bursts, [("fast", 20, at(seconds=59.5), 20, False)])


def test_funnel_allows_equal_timestamps_but_not_out_of_order_steps(silver):
    simultaneous = [event(event_type) for event_type in ("purchase", "cart", "view")]
    cart_first = [
        event("cart", at(seconds=-1), product_id=2),
        event(product_id=2),
        event("purchase", product_id=2),
    ]
    purchase_first = [
        event(product_id=3),
        event("purchase", product_id=3),
        event("cart", at(days=1), product_id=3),
    ]
    assert_rows(
        conversion.compute_funnel(silver(*simultaneous, *cart_first, *purchase_first)),
        [(day(0), 3, 2, 1, 2 / 3, 0.5)],
    )


def test_cart_recovery_window_is_exactly_one_week(silver):
    events = silver(
        *(event("cart", product_id=product) for product in (1, 1, 2, 3)),
        event("purchase", at(days=7), user_session="t"),
        event("purchase", at(days=7, **EPSILON), user_session="t", product_id=2),
        event("remove_from_cart", product_id=3),
    )
    assert_rows(
        conversion.find_abandoned_carts(events),
        [("s", 1, 7, at(), 2, at(days=7)), ("s", 2, 7, at(), 1, None)],
    )


def test_attribution_window_includes_both_bounds(silver):
    views = [
        (at(microseconds=-1), "a"),
        (at(), "z"),
        (at(), "b"),
        (at(days=7), "c"),
        (at(days=7, **EPSILON), "d"),
    ]
    purchases = [
        event("purchase", at(days=7), product_id=product) for product in (1, 2)
    ]
    events = silver(
        *(event("view", ts, user_session=session) for ts, session in views), *purchases
    )
    expected = [
        (7, 1, at(days=7), 3, at(), at(days=7), "b"),
        (7, 2, at(days=7), 0, None, None, None),
    ]
    assert_rows(conversion.attribute_purchases(events), expected)


def test_gap_of_exactly_30_minutes_does_not_split_visit(silver):
    last_ts = at(hours=1, **EPSILON)
    events = silver(
        event(),
        event("view", at(minutes=30), user_session="t"),
        event("view", last_ts, user_session=""),
    )
    assert_rows(
        users.sessionise_visits(events),
        [(7, 1, at(), at(minutes=30), 2, 2), (7, 2, last_ts, last_ts, 1, 0)],
    )


def test_cohort_weeks_begin_on_monday(silver):
    sunday_night = at(hours=-12, microseconds=-1)
    events = silver(
        event("view", sunday_night),
        event("view", sunday_night, user_id=8),
        event("view", at(hours=-12)),
    )
    assert_rows(
        users.compute_retention(events),
        [(day(-7), 0, 2, 2, 1), (day(-7), 1, 2, 1, 0.5)],
    )


def test_active_user_counts_use_7_and_28_day_rolling_windows(silver):
    events = silver(
        *(
            event("view", at(days=n), user_id=user)
            for n, user in ((0, 1), (6, 2), (7, 2), (28, 3))
        )
    )
    expected = [
        (0, 1, 1, 1, 1, 1),
        (6, 1, 2, 2, 1, 0.5),
        (7, 1, 1, 2, 0, 0.5),
        (28, 1, 1, 2, 1, 0.5),
    ]
    assert_rows(
        users.count_active_users(events),
        [(day(n), *metrics) for n, *metrics in expected],
    )


def test_rfm_scores_ties_equally_and_rounds_half_cents_up(silver):
    purchases = [(1, 0, 0.125), (2, 0, 0.13), (3, 0, 1.0), (3, 2, 1.0), (4, 5, -1.0)]
    events = silver(
        *(
            event("purchase", at(days=n), user_id=user, price=price)
            for user, n, price in purchases
        )
    )
    assert_rows(
        users.compute_rfm_scores(events),
        [(1, 2, 1, 13, 1, 1, 1), (2, 2, 1, 13, 1, 1, 1), (3, 0, 2, 200, 4, 4, 4)],
    )


def test_conversion_rate_is_null_for_day_without_sessions(silver):
    anonymous = event("purchase", at(days=2), user_id=0, user_session=None)
    events = silver(event("purchase"), event(user_session="t"), anonymous)
    expected = [
        (day(0), 2, 1, 1, 1, 2, 1, 0.5, 2.5, 2.5),
        (day(2), 1, 1, 0, 0, 0, 0, None, 2.5, 5),
    ]
    assert_rows(traffic.compute_daily_metrics(events), expected)


def test_cube_subtotals_count_distinct_users(silver):
    cube = traffic.build_traffic_cube(silver(event("VIEW"), event("view", at(days=-1))))
    counts_by_day = {-1: 2, 1: 1, 2: 1}
    expected = [
        (d, hour, event_type, n, 1, 1)
        for d, n in counts_by_day.items()
        for hour in (-1, 12)
        for event_type in ("all", "view")
    ]
    assert_rows(cube, expected)


def test_traffic_at_exactly_three_times_baseline_is_normal(silver):
    counts = [3, 3, 3, 9, 10, 1]
    events = [
        event("view", at(days=n))
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    noon_df = traffic.detect_hourly_anomalies(
        silver(*events, event("view", at(days=9, hours=1)))
    ).filter("event_hour = 12")
    anomaly_labels = {0: "drop", 10: "spike"}
    assert_rows(
        noon_df.drop("event_date"),
        [(12, n, 3, anomaly_labels.get(n, "normal")) for n in [*counts, 0]],
    )


def test_category_tree_keeps_empty_levels(silver):
    events = silver(
        event("purchase", category_code="a."),
        event(category_code=".b"),
        event(category_code=None),
    )
    expected = [
        ("a", 1, 1, 1, 1, 2.5),
        ("a.", 2, 1, 1, 1, 2.5),
        ("", 1, 2, 0, 1, 0),
        (".b", 2, 1, 0, 1, 0),
    ]
    assert_rows(catalog.rollup_category_tree(events), expected)


def test_best_sellers_break_ties_by_views_then_product_id(silver):
    events = silver(
        *(event("purchase", product_id=n) for n in (1, 2, 3)),
        event(product_id=3),
        event(product_id=4),
    )
    expected = [
        ("toys", 1, 3, 1, 1, 2.5),
        ("toys", 2, 1, 1, 0, 2.5),
        ("toys", 3, 2, 1, 0, 2.5),
    ]
    assert_rows(catalog.get_best_sellers(events), expected)


def test_previous_brand_share_is_from_exactly_one_week_earlier(silver):
    purchases = [(0, " ACME "), (0, None), (1, "acme"), (3, "acme")]
    shares = catalog.compute_brand_shares(
        silver(*(event("purchase", at(weeks=n), brand=brand) for n, brand in purchases))
    )
    expected = [
        (0, "acme", 0.5, None),
        (0, "", 0.5, None),
        (7, "acme", 1, 0.5),
        (21, "acme", 1, None),
    ]
    assert_rows(
        shares, [(day(n), "toys", brand, 1, 2.5, *rest) for n, brand, *rest in expected]
    )


def test_reverted_price_starts_new_interval(silver):
    prices = [(0, 2.0), (1, 2.0), (1, 1.0), (2, 3.0), (3, NAN), (4, 2.0)]
    intervals = catalog.build_price_intervals(
        silver(*(event("view", at(days=n), price=price) for n, price in prices))
    )
    expected = [
        (1, at(), at(days=2), 2, None),
        (1, at(days=2), at(days=4), 3, 2),
        (1, at(days=4), None, 2, 3),
    ]
    assert_rows(intervals, expected)


def test_brand_backfill_takes_max_on_ties_and_ignores_later_events(raw):
    events = raw(
        event("view", at(hours=-1), brand=None),
        event(brand=""),
        event(brand="a"),
        event(brand="b"),
    )
    assert_rows(
        catalog.backfill_brands(events),
        [(at(hours=-1), 1, "s", "", None), (at(), 1, "s", "b", at())],
    )


def test_cart_rate_slope_requires_price_variance(silver):
    events = silver(
        event(price=1.0),
        event("cart"),
        event("view", at(days=1), price=math.e),
        event(category_code="x"),
    )
    slopes = sorted(catalog.compute_cart_rate_slopes(events).collect())
    assert slopes == [("toys", 2, 0.5, pytest.approx(-1)), ("x", 1, 0, None)]


def test_single_purchases_count_as_baskets(silver):
    purchases = [("a", 1), ("a", 2), ("a", 2), ("b", 1), ("c", 3), ("d", 3), ("", 2)]
    events = silver(
        *(
            event("purchase", user_session=session, product_id=product)
            for session, product in purchases
        )
    )
    assert_rows(baskets.get_co_purchased_products(events), [(1, 2, 1, 0.25, 0.5, 1, 2)])


def test_co_viewed_products_require_two_shared_sessions(silver):
    session_views = {"a": (1, 2, 3), "b": (1, 2, 2), **dict.fromkeys("cdefgh", (1,))}
    events = silver(
        *(
            event(user_session=session, product_id=n)
            for session, products in session_views.items()
            for n in products
        )
    )
    assert_rows(
        baskets.get_co_viewed_products(events), [(1, 1, 2, 2, 0.5), (2, 1, 1, 2, 0.5)]
    )


def test_user_groups_ignore_empty_session_ids_and_anonymous_users(silver):
    session_users = [
        ("a", 3),
        ("a", 2),
        ("b", 2),
        ("b", 5),
        ("b", 0),
        ("c", 0),
        ("c", 9),
        ("", 9),
        ("", 3),
    ]
    events = silver(
        *(event(user_session=session, user_id=user) for session, user in session_users)
    )
    assert_rows(user_groups(events), [(2, 2, 3), (3, 2, 3), (5, 2, 3), (9, 9, 1)])


def test_null_and_empty_session_ids_share_one_session_cap(raw):
    events = raw(
        event(),
        event(),
        *(event("purchase", user_session=session) for session in (None, "", "")),
    )
    assert_rows(session_sizes(events, cap=2), [("s", 2, False), ("", 3, True)])
    assert_rows(
        rejections.evaluate_session_caps(events, [1, 2, 3]),
        [(1, 2, 5, 3, 0), (2, 1, 3, 3, 2), (3, 0, 0, 0, 5)],
    )


def test_rejection_reason_is_first_failed_check(raw):
    invalid = [
        event(" view", None, product_id=None),
        event(" view", product_id=None),
        event(" view"),
    ]
    rejected_df = rejections.rejections(
        raw(*invalid, event(), *[event(user_session="t")] * 2), session_cap=1
    )
    assert_rows(
        rejected_df.select("reason"),
        [["no_time"], ["no_product"], ["bad_type"], *[["heavy_session"]] * 2],
    )


def test_type_violations_returns_one_row_per_violation(silver):
    violations = rejections.type_violations(
        silver(event(price=-1.0), event("view", at(**EPSILON), user_id=-1))
    )
    assert_rows(
        violations.select("problem"), [["fractional_second"], ["negative_user_id"]]
    )


def test_row_equal_to_watermark_is_missed(raw):
    second_load = [
        event("purchase", ts, load_no=2)
        for ts in (None, at(days=-1), at(), at(**EPSILON))
    ]
    events = raw(event("refund"), *second_load)
    assert_rows(
        lateness.trace_watermark(events),
        [(1, None, at(), 1, 0, 0, None), (2, at(), at(**EPSILON), 1, 2, 1, 86_400)],
    )
    assert_rows(
        lateness.delay_distribution(events), [(0, 1, 1, 2.5, 0.5), (1, 1, 1, 2.5, 1)]
    )
    assert_rows(
        lateness.incremental_drift(events),
        [(day(-1), 1, 1, 0, 1, 0), (day(0), 2, 2, 1, 1, 0)],
    )


def test_backlog_uses_latest_saved_watermark_even_if_lower(spark, raw):
    history = [
        ("set back", at(days=9), 1),
        ("set back", at(), 2),
        ("ahead", at(days=9), 1),
        ("cleared", None, 1),
    ]
    schema = "hwm_expression string, hwm_name string, hwm_value timestamp_ntz, batch_id bigint"
    watermarks = make_df(spark, schema, [("event_time", *entry) for entry in history])
    backlog = lateness.watermark_backlog(
        raw(event(), event("refund", at(days=1)), event("view", None)), watermarks
    )
    expected = [
        ("set back", 1, 1, at(days=1)),
        ("ahead", 0, 0, at(days=9)),
        ("cleared", 2, 2, at(days=1)),
    ]
    assert_rows(backlog.drop("hwm_value"), expected)


def test_profiling_counts_empty_string_and_nan_as_values_but_not_null(raw):
    events = raw(
        *(
            event(brand=brand, price=NAN, load_no=n)
            for n, brand in enumerate([None, None, "", "\U0001f600"])
        )
    )
    profile = profiling.column_profile(events).filter(
        "column_name IN ('brand', 'price')"
    )
    assert_rows(
        profile, [("brand", 4, 2, 2, 1, 1, 1), ("price", 4, 0, 1, 4, None, None)]
    )
    deduplicated_df = profiling.deduplicate_with_counts(events).select(
        "brand", "copies", "first_load", "last_load"
    )
    assert_rows(
        deduplicated_df, [(None, 2, 0, 1), ("", 1, 2, 2), ("\U0001f600", 1, 3, 3)]
    )


def test_conflicting_ids_break_ties_lexicographically(raw):
    events = raw(
        event(category_id=9), event(category_id=10), event(category_id=None, brand="")
    )
    assert_rows(
        profiling.conflicting_attributes(events),
        [("product_category", 1, 2, 2, "10", 1)],
    )


def test_drift_compares_with_previous_load_across_numbering_gaps(raw):
    events = raw(
        *(
            event(load_no=n, brand=brand)
            for n, brand in ((1, None), (1, "a"), (5, ""), (5, "a"))
        )
    )
    assert_rows(
        profiling.distribution_drift(events).filter("column_name = 'brand'"),
        [(5, "brand", 1, 0.5, 1, 1)],
    )
