import json
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from clickrefine.llm import bpe
from clickrefine.llm.kernels import automaton
from clickrefine.llm.kernels.arrays import to_list_array
from tests.builders import make_df
from tests.comparison import assert_rows, explain_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df

FRAGMENTS = (
    *"ab st'1!=\n\t\xa0　é中",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
    "\r\n",
    "\U0001f600",
    "the",
)


def tokenizer_with_merges(merges: list[tuple[str, str]]) -> tokenizers.Tokenizer:
    tokens = [
        *sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet()),
        *map("".join, merges),
    ]
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    return tokenizer


def random_merges(rng: random.Random) -> list[tuple[str, str]]:
    """Generate BPE merges over a two-letter alphabet, including self-overlapping and unreachable ones."""
    tokens, merges = ["a", "b"], []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    return merges


def compile_tokenizer(tokenizer: tokenizers.Tokenizer) -> bpe.Tokenizer:
    return bpe.Tokenizer.compile(json.loads(tokenizer.to_str()))


def assert_encodings_match(tokenizer: tokenizers.Tokenizer, texts: list[str]) -> None:
    actual = to_list_array(
        *compile_tokenizer(tokenizer).encode(pa.array(texts))
    ).to_pylist()
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_encoding_matches_library_on_random_texts(library_tokenizer, draw):
    mixed_fragments = [
        "".join(draw.choices(FRAGMENTS, k=draw.randrange(12))) for _ in range(20_000)
    ]
    concatenated_tokens = [
        library_tokenizer.decode(draw.sample(range(50_257), 4)).replace(" ", "")
        for _ in range(20_000)
    ]
    repeated_chars = [char * count for char in "a=-. \n0" for count in range(130)]
    assert_encodings_match(
        library_tokenizer, [*mixed_fragments, *concatenated_tokens, *repeated_chars]
    )


def test_pre_tokenization_matches_library_across_unicode(library_tokenizer, draw):
    code_points = [
        code_point
        for code_point in draw.sample(range(0x32000), 20_000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_encodings_match(
        library_tokenizer,
        [f"a{char}1{char}. {char} {char}'s" for char in map(chr, code_points)],
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_lists_compile_correctly(seed):
    texts = [
        "".join(letters) for size in range(11) for letters in product("ab", repeat=size)
    ]
    assert_encodings_match(
        tokenizer_with_merges(random_merges(random.Random(seed))), texts
    )


@pytest.mark.parametrize("few_words", [0, 300, 10_000])
def test_per_word_fallback_matches_library_at_any_threshold(
    monkeypatch, draw, few_words
):
    monkeypatch.setattr(automaton, "FEW_WORDS", few_words)
    texts = ["".join(draw.choices("ab", k=draw.randrange(60))) for _ in range(600)]
    for _ in range(10):
        assert_encodings_match(tokenizer_with_merges(random_merges(draw)), texts)


def test_encoding_matches_library_on_very_long_words(library_tokenizer, draw):
    alphabets = (
        "abcdefghijklmnopqrstuvwxyz",
        "ACGT",
        "0123456789",
        "=-",
        "=",
        "中文字",
    )
    assert_encodings_match(
        library_tokenizer,
        [" " + "".join(draw.choices(alphabet, k=50_000)) for alphabet in alphabets],
    )


def test_automaton_accepts_only_canonical_token_pairs(draw):
    merges = random_merges(draw)
    tokenizer = tokenizer_with_merges(merges)
    transitions = compile_tokenizer(tokenizer).transitions
    for pair in product(["a", "b", *map("".join, merges)], repeat=2):
        first, second = map(tokenizer.token_to_id, pair)
        both_reachable = transitions.unreachable.isdisjoint([first, second])
        accepted = both_reachable and transitions.has_arc(
            transitions.target[first], np.int64(second)
        )
        assert accepted == (tokenizer.encode("".join(pair)).ids == [first, second])


def test_encode_decode_round_trips_every_row(spark, library_tokenizer, long_text):
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_text]), (None, "no id"), (4, "one")]
    decoded_rows = bpe.decode(bpe.encode(make_documents_df(spark, rows))).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert (
            row.ids
            == library_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_decoding_matches_library_on_truncated_utf8_and_unknown_ids(
    spark, library_tokenizer, draw
):
    id_lists = [
        [draw.choice([draw.randrange(256), draw.randrange(51_000)]) for _ in range(9)]
        for _ in range(500)
    ]
    ids_df = make_df(
        spark,
        "ids array<int>",
        [[ids] for ids in [*id_lists, None, [], [None, -1, 64]]],
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert_rows(
        bpe.decode(ids_df).select("decoded"),
        [[text] for text in [*expected, "", "", "a"]],
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62C3")).cast("string").alias("text")
    )
    assert bpe.decode(bpe.encode(invalid_df)).first().decoded == "a�b�"


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs_df = make_documents_df(
        spark, [(1, "a", "old", 7, 8)], "IDS string, computed int, `a.b` int"
    )
    assert bpe.encode(docs_df).collect() == [(1, "a", [64], 7, 8)]
    assert bpe.decode(bpe.encode(docs_df.limit(0))).collect() == []


def test_encode_and_decode_do_not_shuffle(spark):
    assert "Exchange" not in explain_plan(
        bpe.decode(bpe.encode(spark.range(9).selectExpr("string(id) AS text")))
    )


def test_rejects_unsupported_tokenizers():
    lowercase_tokenizer = tokenizer_with_merges([])
    lowercase_tokenizer.normalizer = tokenizers.normalizers.Lowercase()
    with pytest.raises(ValueError, match="byte-level"):
        compile_tokenizer(lowercase_tokenizer)
    with pytest.raises(ValueError, match="earlier"):
        compile_tokenizer(tokenizer_with_merges([("ab", "a"), ("a", "b")]))
