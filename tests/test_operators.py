"""Tests for the generic operators, checked against brute-force implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickrefine.operators.cooccurrence import build_stripes
from clickrefine.operators.joins import asof_join, lookup
from clickrefine.operators.ranking import number_by_frequency, top_per_group
from clickrefine.operators.running import running_aggregates, with_rows_below
from clickrefine.quality.profiling import deduplicate_with_counts
from clickrefine.scratch import stage
from tests.builders import at, event, make_df, make_raw_df
from tests.comparison import assert_rows, explain_plan


@pytest.fixture
def draw():
    return random.Random(1)


def test_running_totals_carry_across_buckets_and_include_ties(spark, draw):
    rows = [
        (draw.choice("aab"), draw.randrange(-20, 20), draw.choice([None, -2, 1, 5]))
        for _ in range(200)
    ]

    def compute_total(key, position):
        amounts = [
            amount
            for k, p, amount in rows
            if k == key and p <= position and amount is not None
        ]
        return sum(amounts) if amounts else None

    df = make_df(spark, "key string, position int, amount bigint", rows)
    result = running_aggregates(
        df, ["key"], F.floor(F.col("position") / 3), ["position"], {"amount": F.sum}
    )
    assert_rows(
        result,
        [(key, position, compute_total(key, position)) for key, position, _ in rows],
    )


def test_with_rows_below_computes_exact_rank(spark, draw):
    counts = Counter(
        draw.choice([-1, 1]) * draw.choice([0.0, 0.001, 0.5, 3.0, 3.0001, 1e6, 1e300])
        for _ in range(99)
    )
    ranked = with_rows_below(
        make_df(spark, "value double, rows_at bigint", counts.items()), [], "value"
    )
    expected = [
        (value, n, sum(m for other, m in counts.items() if other < value))
        for value, n in counts.items()
    ]
    assert_rows(ranked, expected)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join(spark, draw, forward, strict):
    def random_timestamp():
        return at(minutes=20 * draw.randrange(15))

    left = [
        (draw.choice([1, 1, 2, 3, None]), random_timestamp()) for _ in range(80)
    ] + [(1, None)]
    right = [
        (draw.choice([1, 1, 2, None]), random_timestamp(), draw.choice("xyz"))
        for _ in range(20)
    ] + [(1, None, "x")]

    def find_match(key, left_ts):
        if key is None or left_ts is None:
            return None, None
        candidates = [
            (right_ts, value)
            for k, right_ts, value in right
            if k == key and right_ts is not None
        ]
        candidates = [
            row
            for row in candidates
            if (not strict if row[0] == left_ts else (row[0] > left_ts) == forward)
        ]
        return max(
            candidates,
            key=lambda row: (-abs(row[0] - left_ts), row[1]),
            default=(None, None),
        )

    joined = asof_join(
        make_df(spark, "key int, asked timestamp_ntz", left),
        make_df(spark, "key int, seen timestamp_ntz, value string", right),
        ["key"],
        "asked",
        "seen",
        forward=forward,
        strict=strict,
    )
    assert_rows(joined, [(*row, *find_match(*row)) for row in left])


def test_lookup_respects_lower_session_broadcast_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "BroadcastHashJoin" in explain_plan(
        lookup(spark.range(999), spark.range(3), ["id"])
    )
    assert "Broadcast" not in explain_plan(
        lookup(spark.range(999), spark.range(30), ["id"])
    )


def test_build_stripes_prunes_infrequent_items_and_deduplicates_baskets(spark):
    large_baskets = [
        [[1, 2, *range(start, start + 4998)]] for start in range(10_000, 50_000, 10_000)
    ]
    baskets = make_df(spark, "items array<bigint>", large_baskets)
    item_counts = stage(
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("baskets"))
    )
    assert sorted(
        build_stripes(baskets, item_counts, min_shared=2, ascending=False).collect()
    ) == [(1, [1, 2], 4), (2, [1, 2], 4)]


def test_top_per_group_limits_rows_before_the_shuffle(spark):
    plan = explain_plan(
        top_per_group(
            spark.range(99).withColumn("key", F.col("id") % 2), ["key"], ["id"], 3
        )
    )
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_number_by_frequency_assigns_consecutive_ranks(spark, draw):
    counts = make_df(
        spark,
        "key int, n bigint",
        [(key, draw.choice([1, 1, 1, 2, 9])) for key in range(300)],
    )
    rows = number_by_frequency(counts, "key", "n", "place").orderBy("place").collect()
    assert [row.place for row in rows] == list(range(1, 301))
    assert [row.n for row in rows] == sorted((row.n for row in rows), reverse=True)


def test_deduplication_keeps_visit_events_in_one_partition(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    events = make_raw_df(
        spark,
        [event(product_id=n, load_no=load_no) for n in range(50) for load_no in (1, 3)],
    )
    result = deduplicate_with_counts(events).select(
        "copies", "first_load", "last_load", F.spark_partition_id()
    )
    assert_rows(result, [(2, 1, 3, 0)] * 50)
