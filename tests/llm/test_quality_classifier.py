import numpy as np
import pyarrow as pa
import pytest

from clickrefine.llm.examples import sample_labelled_docs
from clickrefine.llm.quality_classifier import fit_quality_model, score_quality
from tests.builders import make_df, values
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def labelled_texts(rng, count: int) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, quality) rows in which every fourth text is corrupted and labelled 0."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: (" ".join(words(rng, 5)) + "\n") * 20,
    ]
    texts = [
        generate_prose(rng, rng.randrange(40, 200), rng.choice(["north", "south"]))
        for _ in range(count)
    ]
    return [
        (n, text if n % 4 else rng.choice(corruptions)(text), int(n % 4 > 0))
        for n, text in enumerate(texts)
    ]


def test_classifies_held_out_documents(spark, draw):
    docs_df = make_documents_df(spark, labelled_texts(draw, 600), "quality int")
    model = fit_quality_model(docs_df, docs_df.filter("doc_id < 400"), max_examples=300)
    assert len(model.examples) == 300
    assert (
        score_quality(docs_df.filter("doc_id >= 400"), model)
        .filter("predicted != quality")
        .count()
        <= 2
    )


def test_score_is_weighted_vote_of_nearest_neighbours(spark, draw):
    rows = [(n, text, draw.randrange(2)) for n, text, _ in labelled_texts(draw, 300)]
    docs_df = make_documents_df(spark, rows, "quality int")
    model = fit_quality_model(docs_df, docs_df, neighbours=5)
    texts = [
        row.text
        for row in sample_labelled_docs(docs_df, docs_df, "quality", 300)
        .orderBy("lot")
        .collect()
    ]
    similarities = model.examples @ model.examples.T
    expected = [
        np.average(model.labels[np.argsort(-row)[:5]], weights=-np.sort(-row)[:5])
        for row in similarities
    ]
    assert model.scores(pa.array(texts)) == pytest.approx(expected, abs=1e-4)


def test_score_includes_all_tied_neighbours(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "a b", 1), (2, "b a", 0), (3, "a  b", 1), (4, "b  a", 1)],
        "quality int",
    )
    assert values(
        score_quality(docs_df, fit_quality_model(docs_df, docs_df, neighbours=1)),
        "score",
    ) == pytest.approx([0.75] * 4)


def test_handles_null_duplicate_and_unmatched_labels(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (1, "z"),
            (2, None),
            (3, "c"),
            (4, "c"),
            (5, "e"),
            (None, "f"),
        ],
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(1, 1), (1, 0), (2, 0), (3, 1), (4, 1), (5, None), (6, 1), (None, 1)],
    )
    assert_rows(
        sample_labelled_docs(docs_df, labels_df, "quality", 9).drop("lot"),
        [("a", 0.5), ("", 0), ("c", 1)],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, draw, long_text):
    train_df = make_documents_df(spark, labelled_texts(draw, 100), "quality int")
    model = fit_quality_model(train_df, train_df)
    docs_df = make_documents_df(
        spark,
        [(n, text, "stale") for n, text in enumerate([*EDGE_CASE_TEXTS, long_text])],
        "score string",
    )
    predictions = collect_by_id(score_quality(docs_df, model))
    assert [predictions[n].score for n in range(4)] == [0.75] * 4
    assert predictions[4].score == pytest.approx(predictions[5].score)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions.values()
    )
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, "text")])
    assert_rows(
        score_quality(
            docs_df, fit_quality_model(docs_df, make_df(spark, LABEL_SCHEMA, []))
        ),
        [(1, "text", 0.5, 1)],
    )
