import random

import numpy as np
import pyarrow as pa
import pytest

from clickrefine.llm.kernels.arrays import concat_ranges
from clickrefine.llm.kernels.recompression import (
    compute_anchors,
    build_symbol_levels,
    extract_passages,
)
from clickrefine.llm.kernels.stretches import Stretches
from clickrefine.llm.kernels.text import Texts
from clickrefine.llm.substrings import remove_duplicate_substrings
from tests.comparison import assert_rows
from tests.llm.corpus import collect_by_id, make_documents_df, words


def generate_overlapping_texts(rng: random.Random, count: int) -> list[str]:
    """Generate texts that mix random words, excerpts of a shared passage, single-word runs and periodic patterns."""
    passage = words(rng, 200)

    def generate_segment() -> list[str]:
        start = rng.randrange(200)
        size = rng.randrange(45)
        random_words = words(rng, size)
        excerpt = passage[start : start + size]
        binary_words = rng.choices("ab", k=size)
        return rng.choice(
            [
                random_words,
                excerpt,
                binary_words,
                ["a"] * size,
                passage[: rng.randint(2, 5)] * (size // 3),
            ]
        )

    return [
        " ".join(word for _ in range(rng.randrange(6)) for word in generate_segment())
        for _ in range(count)
    ]


@pytest.mark.parametrize("width", [1, 3, 8, 20, 50])
def test_anchors_cover_all_windows_and_match_for_equal_windows(draw, width):
    spans = Texts.of(pa.array(generate_overlapping_texts(draw, 600))).words()
    keys, range_starts, counts = compute_anchors(
        spans, build_symbol_levels(spans, width)[0], width
    )
    starts = concat_ranges(range_starts, counts)
    all_words = spans.strings().to_pylist()
    seen = {}
    assert starts.tolist() == spans.window_starts(width).tolist()
    for start, key, range_start in zip(
        starts, np.repeat(keys, counts), np.repeat(range_starts, counts)
    ):
        window = tuple(all_words[start : start + width])
        first_start, first_key, first_range_start = seen.setdefault(
            window, (start, key, range_start)
        )
        assert key == first_key
        assert (range_start == first_range_start) == (start == first_start)


def test_anchors_are_sparse_and_rarely_collide(long_text):
    spans = Texts.of(pa.array([long_text])).words()
    keys, _, _ = compute_anchors(spans, build_symbol_levels(spans, 20)[0], 20)
    assert len(set(keys.tolist())) == len(keys) < 400_000 / 6


@pytest.mark.parametrize("width", [1, 3, 20])
def test_equal_high_level_symbols_expand_to_same_words(draw, width):
    spans = Texts.of(pa.array(generate_overlapping_texts(draw, 600) * 2)).words()
    all_words, seen = spans.strings().to_pylist(), {}
    for symbol, checksum, start, n_windows in zip(
        *extract_passages(spans, build_symbol_levels(spans, width)[1], width)
    ):
        content = (checksum, all_words[start : start + n_windows + width - 1])
        assert seen.setdefault(symbol, content) == content
    assert seen


def test_high_level_symbols_cover_most_of_long_duplicate_regardless_of_offset(draw):
    passage = " ".join(words(draw, 5000))
    spans = Texts.of(
        pa.array([passage, " ".join([*words(draw, 77), passage, "end"])])
    ).words()
    symbols, _, starts, counts = extract_passages(
        spans, build_symbol_levels(spans, 20)[1], 20
    )
    is_duplicate = (starts >= 5000) & np.isin(symbols, symbols[starts < 5000])
    assert len(set(concat_ranges(starts[is_duplicate], counts[is_duplicate]))) > 4800


def test_interval_operations_do_not_materialize_positions():
    large_intervals = Stretches.of(
        pa.array([[{"start": 0, "end": 2 * 10**9}], None, [{"start": 5, "end": 6}] * 2])
    )
    remaining = (
        (large_intervals - Stretches.of(pa.array([[0, 7, 8, 9, 20], [1], []])))
        .lengthened(2)
        .to_column(3)
        .to_pylist()
    )
    assert [[tuple(span.values()) for span in row] for row in remaining] == [
        [(1, 9), (10, 2 * 10**9 + 2)],
        [],
        [(5, 8)],
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c"), (2, " é\n\na\tb  c\nz  y\n"), (3, "a b d")]
    )
    rows_by_id = collect_by_id(remove_duplicate_substrings(docs_df, window=3))
    assert [(rows_by_id[n].text, rows_by_id[n].removed) for n in (2, 3)] == [
        (" é\n\nz  y\n", [(1, 4)]),
        ("a b d", []),
    ]


def test_removes_very_long_duplicate_and_keeps_unique_words(spark, long_text):
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(
            make_documents_df(spark, [(2, f"Preface {long_text} end"), (1, long_text)])
        )
    )
    assert (rows_by_id[1].n_removed, rows_by_id[2].n_removed, rows_by_id[2].text) == (
        0,
        400_000,
        "Preface end",
    )


def test_handles_duplicate_rows_shared_and_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c d"),
        (2, "x y z 1"),
        (2, "x y z 2"),
    ]
    docs_df = make_documents_df(
        spark,
        [(*row, "stale", 7, 8) for row in rows],
        "removed string, text_hash int, rest int",
    )
    expected = [(1, 0, 7, 8), (1, 0, 7, 8), (None, 3, 7, 8), (2, 0, 7, 8), (2, 3, 7, 8)]
    assert_rows(
        remove_duplicate_substrings(docs_df, window=3).select(
            "doc_id", "n_removed", "text_hash", "rest"
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert_rows(
        remove_duplicate_substrings(make_documents_df(spark, rows)).drop("removed"),
        [(1, None, 0, 0)] * len(rows),
    )
