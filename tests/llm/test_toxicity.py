"""Test toxicity scoring, using made-up words as toxic terms."""

import random

import numpy as np
import pytest

from clickrefine.llm.kernels import ordinal
from clickrefine.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
)

INSULTS = {
    0: [""],
    1: ["zib", "Zorp"],
    2: ["krax", "KROX"],
    3: ["vuxxor", "vuxxim", "vuxxat"],
}


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(4)
    grades = rng.choices(range(4), [7, 1, 1, 1], k=900)
    texts = [
        f"{generate_prose(rng, 40)} {rng.choice(INSULTS[grade])} {generate_prose(rng, 9)}"
        for grade in grades
    ]
    return make_documents_df(spark, zip(range(900), texts, grades), "truth int")


@pytest.fixture(scope="module")
def model(graded):
    return fit_toxicity(graded, graded.where("doc_id < 600"), "truth")


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(3)
    features = rng.random((20_000, 4)) < 0.3
    weights = np.array([2.0, 0.0, 1.0, 3.0])
    thresholds = [0.5, 2.0, 4.0]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    rows, columns = np.nonzero(features)
    fitted_params = ordinal.fit(
        ordinal.SparseRows(features.shape, rows, columns, np.ones(len(rows))),
        grades,
        penalty=0.1,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_predicts_grades_of_held_out_texts(graded, model):
    scored_pdf = score_toxicity(graded.where("doc_id >= 600"), model).toPandas()
    assert (scored_pdf.toxic == (scored_pdf.truth > 0)).all()
    assert (scored_pdf.grade == scored_pdf.truth).mean() > 0.98
    assert (scored_pdf.severity - scored_pdf.truth).abs().mean() < 0.05


def test_detects_toxicity_in_unseen_variant_and_at_end_of_long_text(
    spark, model, long_text
):
    texts = ["you vuxxelope", long_text, f"{long_text} krax"]
    predictions = collect_by_id(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    )
    assert [predictions[n].toxic for n in range(3)] == [True, False, True]


def test_severity_from_binary_labels_increases_with_toxic_term_count(spark, draw):
    counts = draw.choices([0, 1, 4, 12], [6, 1, 1, 1], k=900)
    rows = [
        (n, generate_prose(draw, 30) + " zib" * count, int(count > 0), count)
        for n, count in enumerate(counts)
    ]
    docs_df = make_documents_df(spark, rows, "toxic int, insults int")
    scored_pdf = score_toxicity(
        docs_df, fit_toxicity(docs_df, docs_df, flag_grades=3)
    ).toPandas()
    assert scored_pdf.groupby("insults").severity.mean().tolist() == pytest.approx(
        [0, 1, 2, 3], abs=0.3
    )


def test_detects_mild_toxicity_when_grading_noisy_binary_labels(spark, draw):
    insults = [f"z{vowel}{consonant}k" for vowel in "aiou" for consonant in "bpv"]
    counts = [draw.randint(2, 30) if draw.random() < 0.15 else 0 for _ in range(3000)]
    train_rows = [
        (
            n,
            " ".join([generate_prose(draw, 60), *draw.choices(insults, k=count)]),
            int(count > 0 or draw.random() < 0.005),
        )
        for n, count in enumerate(counts)
    ]
    train_df = make_documents_df(spark, train_rows, "toxic int")
    test_rows = [
        (n, " ".join([generate_prose(draw, 60), *draw.sample(insults, n % 2 * 2)]))
        for n in range(400)
    ]
    scored_pdf = score_toxicity(
        make_documents_df(spark, test_rows),
        fit_toxicity(train_df, train_df, flag_grades=3),
    ).toPandas()
    assert (scored_pdf.toxic == (scored_pdf.doc_id % 2 == 1)).mean() >= 0.99


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = make_documents_df(
        spark, [(None, text, "stale") for text in EDGE_CASE_TEXTS], "severity string"
    )
    assert_rows(
        score_toxicity(docs_df, model).selectExpr("grade", "toxic", "severity < 0.1"),
        [(0, False, True)] * 12,
    )
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize("flag_grades", [1, 3])
@pytest.mark.parametrize(("label", "grade"), [(None, 0), (0, 0), (2, 2)])
def test_single_class_or_null_labels_predict_constant_grade(
    spark, label, grade, flag_grades
):
    docs_df = make_documents_df(spark, [(1, "a", label), (2, None, label)], "truth int")
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, docs_df, "truth", flag_grades=flag_grades)
    )
    assert_rows(scored_df.select("severity", "toxic"), [(grade, grade > 0)] * 2)
