import numpy as np
import pytest

from clickrefine.llm import linking
from clickrefine.llm.kernels import setsketch
from clickrefine.llm.kernels.arrays import lengths_to_offsets
from clickrefine.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_prose,
)


def compute_sketches(sets: list[np.ndarray]) -> np.ndarray:
    return setsketch.build_sketches(
        lengths_to_offsets(np.array([len(elements) for elements in sets])),
        np.concatenate(sets),
        240,
    )


def random_elements(*shape: int) -> np.ndarray:
    return np.random.default_rng(5).integers(0, 2**64, shape, np.uint64)


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def assert_matches_brute_force(spark, rng, texts: list[str | None]) -> None:
    texts = dict(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    groups = brute_force.duplicate_groups(texts)
    expected = [
        (n, len(brute_force.word_shingles(text)), groups[n], groups[n] == n)
        for n, text in texts.items()
    ]
    assert_rows(find_near_duplicates(make_documents_df(spark, texts.items())), expected)


@pytest.fixture
def no_tiles(monkeypatch):
    """Treat every group as large and fail if any document falls back to tiled comparison."""

    def assert_no_batches(similarity, batches):
        assert not list(batches)
        yield from ()

    monkeypatch.setattr(linking, "FEW_TILES", 0)
    monkeypatch.setattr(linking, "TILE_DOCUMENTS", 8)
    monkeypatch.setattr(linking, "_span_tiles", assert_no_batches)


def test_union_sketch_is_elementwise_max_of_sketches():
    elements = random_elements(5000)
    empty, singleton, left, right, union = compute_sketches(
        [elements[:0], elements[:1], elements[1:300], elements[200:], elements]
    )
    assert not empty.any()
    assert (np.maximum.reduce([singleton, left, right]) == union).all()


@pytest.mark.parametrize(
    ("left_only", "shared", "right_only"),
    [(1, 6, 1), (0, 300, 100), (400, 200, 400), (0, 9, 0)],
)
def test_jaccard_estimates_are_unbiased_and_no_worse_than_register_matching(
    left_only, shared, right_only
):
    unions = random_elements(400, left_only + shared + right_only)
    left = unions[:, : left_only + shared]
    right = unions[:, left_only:]
    sketches_and_sizes = [
        arg
        for side in (left, right)
        for arg in (compute_sketches(list(side)), np.full(400, side.shape[1]))
    ]
    estimates = setsketch.JointLikelihood(*sketches_and_sizes).estimates()
    true_jaccard = shared / unions.shape[1]
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.005)
    assert estimates.std() <= 1.1 * np.sqrt(true_jaccard * (1 - true_jaccard) / 240)


def test_handles_threshold_boundaries_transitive_matches_and_edge_cases(
    spark, draw, long_text
):
    # A shingle Jaccard similarity of 30/40 is exactly at the threshold; 30/41 is below it.
    boundary_texts = [
        numbered_words(start, start + size)
        for start, size in ((0, 34), (0, 44), (100, 34), (100, 45))
    ]
    chained_texts = [
        numbered_words(start, start + 100) for start in range(1000, 1400, 10)
    ]
    short_texts = [
        "ONE",
        "Two  Words",
        "two\nwords",
        "words two",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    assert_matches_brute_force(
        spark,
        draw,
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            *chained_texts,
            *short_texts,
            long_text,
            f"{long_text} end",
        ],
    )


def test_large_group_of_low_similarity_variants_skips_tiled_comparison(
    spark, draw, no_tiles
):
    original = generate_prose(draw, 150)
    assert_matches_brute_force(
        spark,
        draw,
        [
            replace_random_words(draw, original, edits)
            for edits in [0, *[1, 7, 9] * 100]
        ],
    )


def test_large_clusters_just_below_threshold_skip_tiled_comparison(
    spark, draw, no_tiles
):
    shared_prefix = generate_prose(draw, 320)
    originals = [f"{shared_prefix} {generate_prose(draw, 72)}" for _ in range(3)]
    texts = [
        replace_random_words(draw, original, edits)
        for original in originals
        for edits in [*[1] * 80, 25, 25]
    ]
    assert_matches_brute_force(spark, draw, texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, draw):
    text = generate_prose(draw, 200)
    other_text = generate_prose(draw, 200)
    retained_rows = [
        (1, text),
        (None, text),
        (None, text),
        (4, None),
        (5, None),
        (6, other_text),
        (6, "its second text"),
    ]
    duplicate_rows = [
        (1, text),
        (2, text),
        (3, replace_random_words(draw, text, 1)),
        (7, other_text.upper()),
    ]
    extra_columns = "kept string, repeats int, sketch int"
    docs_df = make_documents_df(
        spark,
        [(*row, "mine", 7, 8) for row in retained_rows + duplicate_rows],
        extra_columns,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df, [(*row, "mine", 7, 8) for row in retained_rows])


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_handles_corpus_without_duplicates(spark, rows):
    assert_rows(
        find_near_duplicates(make_documents_df(spark, rows)),
        [(1, 1, 1, True)] * len(rows),
    )
