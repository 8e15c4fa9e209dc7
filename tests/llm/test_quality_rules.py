import numpy as np
import pytest

from clickrefine.llm.quality_rules import (
    STATISTICS,
    drop_poor_quality,
    evaluate_quality,
    add_text_statistics,
)
from clickrefine.llm.robust import RobustCovarianceEstimator
from tests.builders import values
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose, words

PEER_GROUP_SCHEMA = "lang string, source string"


def generate_listing(rng) -> str:
    return " | ".join(dict.fromkeys(words(rng, 80)))


def test_text_statistics_match_brute_force(spark, draw, long_text):
    random_texts = [
        "".join(draw.choices(["a", "b", "é", " ", " ", "\n", "\r", "#"], k=60))
        for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, long_text, *random_texts]
    stats_df = add_text_statistics(make_documents_df(spark, enumerate(texts))).select(
        "doc_id", *STATISTICS[:5]
    )
    assert_rows(
        stats_df,
        [(n, *brute_force.text_statistics(text)) for n, text in enumerate(texts)],
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    docs_df = make_documents_df(
        spark,
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(50, 50), make_text(50, 51)]
        ),
    )
    assert values(add_text_statistics(docs_df).filter("base_failed"), "doc_id") == [
        0,
        3,
    ]


@pytest.mark.parametrize(
    ("size", "quantile"), [(1, 3.841), (2, 5.991), (5, 11.070), (6, 12.592)]
)
def test_cutoffs_match_chi_square_quantiles(size, quantile):
    assert RobustCovarianceEstimator([1] * size).cutoff(0.95) ** 2 == pytest.approx(
        quantile, abs=1e-3
    )


def test_outliers_are_detected_per_source(spark, draw):
    rows = [
        (n, generate_prose(draw, draw.randrange(60, 300)), "north", "news")
        for n in range(400)
    ]
    rows += [(1000 + n, generate_listing(draw), "north", "tables") for n in range(100)]
    low_quality_texts = [
        generate_listing(draw),
        generate_prose(draw, 90).upper(),
        generate_prose(draw, 90).replace(" ", "*** "),
        "too short",
    ]
    rows += [
        (-1 - n, text, "north", "news") for n, text in enumerate(low_quality_texts)
    ]
    rows += [
        (-9, generate_listing(draw), "north", "lone junk"),
        (2000, generate_prose(draw, 90), "north", "lone prose"),
    ]
    evaluated_df = evaluate_quality(make_documents_df(spark, rows, PEER_GROUP_SCHEMA))
    assert values(evaluated_df.filter("NOT kept"), "doc_id") == [-9, -4, -3, -2, -1]


def test_duplicated_outliers_do_not_skew_baseline(spark, draw):
    texts = [
        *(generate_prose(draw, 90) for _ in range(200)),
        *(generate_listing(draw) for _ in range(100)),
        *[generate_listing(draw)] * 2000,
    ]
    evaluated_df = evaluate_quality(
        make_documents_df(
            spark,
            [(n, text, "north", "news") for n, text in enumerate(texts)],
            PEER_GROUP_SCHEMA,
        )
    )
    assert values(evaluated_df.filter("kept"), "doc_id") == list(range(200))


def test_handles_null_keys_duplicate_rows_and_conflicting_columns(
    spark, draw, long_text
):
    valid_rows = [(None, generate_prose(draw, 90), None, None, "a", 1, 2)] * 30 + [
        (1, long_text, "x", None, "b", 3, 4)
    ]
    rows = [*valid_rows, *((2, text, None, "s", "c", 5, 6) for text in EDGE_CASE_TEXTS)]
    docs_df = make_documents_df(
        spark, rows, f"{PEER_GROUP_SCHEMA}, kept string, n_words int, row int"
    )
    assert_rows(drop_poor_quality(docs_df), valid_rows)
    assert_rows(
        evaluate_quality(docs_df).groupBy("kept").count(),
        [(True, len(valid_rows)), (False, len(EDGE_CASE_TEXTS))],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_keeps_no_rows_without_peer_documents(spark, rows):
    docs_df = make_documents_df(spark, rows, PEER_GROUP_SCHEMA)
    assert_rows(
        evaluate_quality(docs_df).select("n_words", "distance", "kept"),
        [(0, None, False)] * len(rows),
    )
    assert drop_poor_quality(docs_df).collect() == []
