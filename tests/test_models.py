"""Tests for model accuracy on held-out data and the absence of data leakage."""

import random
from collections import Counter
from datetime import date
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickrefine.models import demand, products, recommendations, sessions, users
from clickrefine.models.queries import BACKTEST_CUTOFF as CUTOFF
from clickrefine.sources.datasets import refined_events, session_labels
from tests.builders import at, event, make_df, make_silver_df, values
from tests.comparison import assert_rows

LABEL_SCHEMA = "user_session string, is_bot boolean, reviewed_at timestamp_ntz"
LATEST_LABELS_SQL = """
    SELECT user_session, last(is_bot ORDER BY reviewed_at, is_bot) AS is_bot
    FROM session_labels WHERE is_bot IS NOT NULL GROUP BY 1
"""
KNOWN_CATEGORIES_SQL = """
    SELECT product_id, top_category AS known_category FROM refined GROUP BY product_id, top_category
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY product_id) AND top_category <> ''
"""


def area_under_curve(y_true: pd.Series, y_score: pd.Series) -> float:
    y_true = y_true.astype(bool)
    return (y_score.rank()[y_true].mean() - (y_true.sum() + 1) / 2) / (~y_true).sum()


def assert_frames_equal(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that the DataFrames match on the columns of `expected`, ignoring row order."""
    columns = list(expected.columns)
    sorted_pdfs = (
        pdf[columns].sort_values(columns, ignore_index=True)
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(*sorted_pdfs, check_dtype=False, rtol=1e-7)


@pytest.fixture(scope="module")
def awkward_silver(spark, awkward_dir):
    return refined_events(spark, awkward_dir)


def test_held_out_labels_do_not_affect_bot_scores(spark, awkward_silver, awkward_dir):
    is_held_out = F.col("user_session") < "4"
    labels_df = session_labels(spark, awkward_dir)
    flipped_df = labels_df.withColumn("is_bot", F.col("is_bot") != is_held_out)
    score_dfs = (
        sessions.compute_bot_scores(awkward_silver, df, is_held_out).drop("is_bot")
        for df in (labels_df, flipped_df)
    )
    assert_frames_equal(*(score_df.toPandas() for score_df in score_dfs))


def test_latest_labels_ignore_nulls_and_prefer_bot_on_ties(spark):
    labels = [("a", True, at()), ("a", False, at(days=1)), ("a", None, at(days=2))]
    labels += [("b", False, at()), ("b", True, at())]
    assert_rows(
        sessions.get_latest_labels(make_df(spark, LABEL_SCHEMA, labels)),
        [("a", False), ("b", True)],
    )


def test_outlier_sessions_have_highest_anomaly_scores(spark):
    normal_events = [
        event(
            "view",
            at(seconds=step * (30 + n % 7)),
            product_id=step // 2,
            user_session=f"usual-{n}",
        )
        for n in range(60)
        for step in range(4 + n % 3)
    ]
    scraper_events = [
        event("view", at(seconds=n / 10), product_id=n, user_session="scraper")
        for n in range(300)
    ]
    buyer_events = [
        event("purchase", at(seconds=n), user_id=None, user_session="buyer")
        for n in range(20)
    ]
    scores_df = sessions.compute_anomaly_scores(
        make_silver_df(spark, normal_events + scraper_events + buyer_events)
    )
    assert values(
        scores_df.orderBy(F.desc("anomaly_score")).limit(2), "user_session"
    ) == ["buyer", "scraper"]


def test_recommendation_scores_match_brute_force_over_all_links(spark):
    rng = random.Random(8)
    histories = [
        [rng.choice([0, rng.randrange(60)]) for _ in range(rng.choice([2, 5, 40]))]
        for _ in range(80)
    ]
    events = [
        event(
            "view",
            at(minutes=minute),
            user_id=user,
            user_session=str(user),
            product_id=item,
        )
        for user, history in enumerate(histories, 1)
        for minute, item in enumerate(history)
    ]
    link_counts = Counter(
        pair
        for history in histories
        for a, b in pairwise(history)
        if a != b
        for pair in ((a, b), (b, a))
    )
    outgoing_counts = Counter(a for a, _ in link_counts.elements())
    user_counts = Counter(item for history in histories for item in set(history))
    decay = 0.5 ** ((CUTOFF - at().date()).days / recommendations.HALF_LIFE_DAYS)

    def compute_score(history, item):
        link_scores = (
            np.log1p(history.count(viewed_item) * decay)
            * link_counts[viewed_item, item]
            / max(outgoing_counts[viewed_item], 1)
            for viewed_item in history
        )
        return max(
            *link_scores,
            recommendations.POPULARITY_WEIGHT * user_counts[item] / user_counts.total(),
        )

    actual = (
        recommendations.recommend(make_silver_df(spark, events), CUTOFF)
        .toPandas()
        .sort_values("rank_no")
    )
    for user, history in enumerate(histories, 1):
        expected_scores = sorted(
            (
                compute_score(history, item)
                for item in user_counts
                if item not in history
            ),
            reverse=True,
        )[:10]
        assert actual.score[actual.user_id == user].tolist() == pytest.approx(
            expected_scores
        )


def long_walks(spark):
    rng = random.Random(9)
    events = [
        event(
            "view",
            at(minutes=minute),
            user_id=user,
            user_session=str(user),
            product_id=rng.randrange(300),
        )
        for user in range(1, 31)
        for minute in range(150)
    ]
    return make_silver_df(spark, events)


def test_recommendations_avoid_join_fan_out_over_product_links(spark):
    events_df = long_walks(spark)
    with patch.object(
        recommendations, "lookup", wraps=recommendations.lookup
    ) as lookup_spy:
        assert recommendations.recommend(events_df, CUTOFF).count() == 300
    assert (
        max(call.args[0].count() for call in lookup_spy.call_args_list)
        <= events_df.count()
    )


def test_recommendations_are_independent_of_page_and_partition_size(spark, monkeypatch):
    expected = recommendations.recommend(long_walks(spark), CUTOFF).collect()
    monkeypatch.setattr(recommendations, "PAGE_LINKS", 3)
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_PART", 20)
    assert_rows(recommendations.recommend(long_walks(spark), CUTOFF), expected)


def test_forecast_uses_history_of_any_age(spark):
    old_events = [event("view", at(weeks=-100 - week)) for week in range(3)] * 4
    assert values(
        demand.forecast_views(make_silver_df(spark, old_events), CUTOFF),
        "forecast_views",
    ) == [0] * 6 + [4]


@pytest.mark.parametrize(
    "model", [users.purchase_scores, recommendations.recommend, demand.forecast_views]
)
def test_future_events_do_not_leak_into_predictions(awkward_silver, model):
    pre_cutoff_df = awkward_silver.where(F.col("event_date") < CUTOFF)
    result_dfs = (
        model(events_df, CUTOFF).drop("bought", "actual_views")
        for events_df in (awkward_silver, pre_cutoff_df)
    )
    assert_frames_equal(*(df.toPandas() for df in result_dfs))


def test_category_prediction_downweights_high_frequency_products(spark):
    def make_view_event(product, session, category):
        return event(
            product_id=product,
            user_session=session,
            category_code=category,
            brand=None,
            price=None,
        )

    events = [make_view_event(1, session, "zoo") for session in "abcdefghijklmnop"]
    events += [
        make_view_event(2, "a", "garden"),
        make_view_event(3, "a", None),
        make_view_event(3, "b", None),
    ]
    predictions_df = products.predict_categories(
        make_silver_df(spark, events), F.lit(False)
    )
    assert values(predictions_df.where("product_id = 3"), "predicted_category") == [
        "garden"
    ]


def test_held_out_categories_do_not_affect_predictions(awkward_silver):
    is_held_out = F.col("product_id") % 5 == 0
    masked_df = awkward_silver.withColumn(
        "top_category", F.when(is_held_out, "masked").otherwise(F.col("top_category"))
    )
    result_dfs = (
        products.predict_categories(events_df, is_held_out)
        for events_df in (awkward_silver, masked_df)
    )
    assert_frames_equal(*(df.drop("known_category").toPandas() for df in result_dfs))


def test_block_count_grows_only_when_ratings_exceed_capacity():
    assert products.choose_num_blocks(70_000_000) == products.choose_num_blocks(
        7_000_000
    )
    assert products.choose_num_blocks(10**9) * products.RATINGS_PER_BLOCK >= 10**9


def test_product_pair_is_staged_once_for_both_directions(spark):
    events = [
        event("view", at(minutes=minute), product_id=item)
        for minute, item in enumerate([1, 2, 1])
    ]
    with patch.object(products, "stage", wraps=products.stage) as stage_spy:
        products.embed_products(
            make_silver_df(spark, events), dimensions=2, iterations=1
        )
    assert values(stage_spy.call_args.args[0], "rating") == [pytest.approx(np.log1p(2))]


@pytest.mark.parametrize("count", [0, 1])
def test_models_handle_empty_and_single_row_input(spark, count):
    events_df = make_silver_df(spark, [event()] * count)
    cutoff = date(2024, 3, 5)
    assert (
        values(
            sessions.compute_bot_scores(
                events_df, make_df(spark, LABEL_SCHEMA, []), F.lit(False)
            ),
            "bot_score",
        )
        == [0.5] * count
    )
    assert (
        values(sessions.compute_anomaly_scores(events_df), "anomaly_score")
        == [0] * count
    )
    assert values(users.purchase_scores(events_df, cutoff), "score") == [0.5] * count
    assert values(users.cluster_users(events_df), "segment") == [0] * count
    assert (
        values(demand.forecast_views(events_df, cutoff), "forecast_views")
        == [1 / 28] * 6 * count + [1] * count
    )
    assert (
        values(
            products.predict_categories(events_df, F.lit(True)), "predicted_category"
        )
        == [None] * count
    )
    assert (
        values(products.embed_products(events_df, dimensions=2), "vector")
        == [[0, 0]] * count
    )
    assert recommendations.recommend(events_df, cutoff).collect() == []
