import random
from itertools import product

import numpy as np
import pytest

from clickrefine.llm.kernels import viterbi
from clickrefine.llm.kernels.arrays import lengths_to_offsets
from clickrefine.llm.kernels.viterbi import decode_best_paths
from clickrefine.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["north"] * 200 + ["south"] * 20 + ["east"] * 10
    rows = [
        (n, generate_prose(rng, 60, language), language)
        for n, language in enumerate(languages)
    ]
    rows += [(None, None, "west"), (None, "unlabelled", None), *[rows[0]] * 5]
    return fit_language_model(
        make_documents_df(spark, rows, "lang string"), texts_per_language=50
    )


def test_viterbi_finds_optimal_path_per_sequence():
    offsets = lengths_to_offsets(np.array([3, 0, 7, 1, 7, 5, 0]))
    scores = np.random.default_rng(1).normal(size=(3, offsets[-1]))
    paths = decode_best_paths(scores, offsets, penalty=0.8)

    def score_path(labels, start):
        return scores[
            list(labels), start + np.arange(len(labels))
        ].sum() - 0.8 * np.count_nonzero(np.diff(labels))

    for start, end in zip(offsets, offsets[1:]):
        best_path = max(
            product(range(3), repeat=end - start),
            key=lambda labels: score_path(labels, start),
        )
        assert tuple(paths[start:end]) == best_path


@pytest.mark.parametrize("piece_length", [1, 7, 256])
@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
def test_chunked_viterbi_matches_single_pass_including_ties(
    monkeypatch, piece_length, penalty
):
    def decode_single_pass(scores):
        trellis, previous_scores, path = [], 0, []
        for emissions in scores.T:
            trellis.append(emissions + previous_scores)
            previous_scores = np.maximum(trellis[-1], trellis[-1].max() - penalty)
        for totals in reversed(trellis):
            path.append(
                path[-1]
                if path and totals[path[-1]] >= totals.max() - penalty
                else totals.argmax()
            )
        return path[::-1]

    monkeypatch.setattr(viterbi, "PIECE_LENGTH", piece_length)
    offsets = lengths_to_offsets(np.array([0, 600, 1, 0, 256, 257, 14, 0]))
    scores = (
        np.random.default_rng(2).integers(-3, 1, (4, offsets[-1])).astype(np.float32)
    )
    expected = [
        label
        for sequence in np.split(scores, offsets[1:-1], axis=1)
        for label in decode_single_pass(sequence)
    ]
    assert decode_best_paths(scores, offsets, penalty).tolist() == expected


def test_identifies_language_of_unseen_texts(spark, model, draw):
    rows = [
        (n, generate_prose(draw, 8, language), language)
        for n, language in enumerate(list(SYLLABLES) * 50)
    ]
    predictions = identify_languages(
        make_documents_df(spark, rows, "lang string"), model
    ).collect()
    assert model.languages == ["north", "south", "east"]
    assert all(
        row.lang_pred == row.lang and row.score > 0.99 and len(row.spans) == 1
        for row in predictions
    )


def test_splits_mixed_text_into_spans_but_ignores_single_loanword(spark, model, draw):
    parts = [
        generate_prose(draw, count, language)
        for count, language in ((30, "south"), (12, "north"), (1, "east"))
    ]
    texts = [" ".join(parts), f"{parts[0]} whthing {parts[0]}"]
    mixed_row, loanword_row = sorted(
        identify_languages(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert [span.lang for span in mixed_row.spans] == ["south", "north", "east"]
    assert [
        mixed_row.text[span.start : span.end] + "." for span in mixed_row.spans
    ] == parts
    assert mixed_row.lang_pred == "south"
    assert 0.5 < mixed_row.score < 0.8
    assert [span.lang for span in loanword_row.spans] == ["south"]


def test_texts_without_known_features_score_zero(spark, model):
    texts = [None, "", "12 + 3 = 15 \U0001f600", "́", "日本語"]
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
    )
    assert [predictions[n].lang_pred for n in range(5)] == ["und"] * 4 + ["north"]
    assert {row.score for row in predictions.values()} == {0}


def test_handles_edge_case_rows_and_conflicting_columns(spark, model, long_text):
    rows = [(None, text, "stale", "kept") for text in [*EDGE_CASE_TEXTS, long_text]]
    predictions = identify_languages(
        make_documents_df(spark, rows, "score string, lang string"), model
    ).collect()
    assert len(predictions) == len(rows)
    assert all(0 <= row.score <= 1 and row.lang == "kept" for row in predictions)
    assert [
        (row.lang_pred, len(row.spans)) for row in predictions if row.text == long_text
    ] == [("north", 1)]


def test_ties_resolve_to_most_frequent_language(spark):
    docs_df = make_documents_df(
        spark, [(1, "same", "a"), (2, "same", "b"), (3, "same", "b")], "lang string"
    )
    predictions = identify_languages(docs_df, fit_language_model(docs_df)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("b", 0.5)}


def test_handles_unusable_training_data_and_empty_input(spark, model):
    docs_df = make_documents_df(spark, [(1, "text", None)], "lang string")
    assert (
        identify_languages(docs_df, fit_language_model(docs_df)).first().lang_pred
        == "und"
    )
    assert identify_languages(docs_df.limit(0), model).collect() == []
    digits_only_df = make_documents_df(spark, [(1, "123", "a")], "lang string")
    assert identify_languages(docs_df, fit_language_model(digits_only_df)).first()[
        3:5
    ] == ("a", 0)
