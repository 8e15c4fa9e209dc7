"""Byte-level BPE encoding and decoding using a DFA that is compiled once and broadcast.

Neither operation shuffles. The broadcast size is bounded by the vocabulary: about 15 MB for 50,000 merges.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrefine.llm.kernels import pretokens
from clickrefine.llm.kernels.arrays import (
    from_binary_array,
    from_list_array,
    to_binary_array,
    to_list_array,
)
from clickrefine.llm.kernels.automaton import (
    LabelTrie,
    Merge,
    Transitions,
    tokenize_words,
)
from clickrefine.llm.kernels.text import Texts
from clickrefine.llm.tasks import sanitised_text, with_computed_columns

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes that map to their own code point in a vocabulary file. All others are mapped to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize `text` into an `ids` column, matching the tokenizers library when it adds no special tokens.

    Null or empty text yields no tokens, and long text is not truncated. Special tokens that appear in the text map
    to their ids. Every row is encoded, including duplicates, and empty input gives empty output. An existing `ids` column
    is overwritten; other columns are preserved. `tokenizer_file` defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    return with_computed_columns(
        docs,
        lambda texts: [to_list_array(*tokenizer.value.encode(texts))],
        "ids array<int>",
        sanitised_text(),
    )


def decode(df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode `ids` into a `decoded` text column, including special tokens.

    Null and out-of-vocabulary ids are skipped, and a null or empty list decodes to ''. Invalid UTF-8, e.g. from
    a truncated sequence, is replaced with U+FFFD. Rows and columns are handled as in `encode`.
    """
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_file)
    decoded_df = with_computed_columns(
        df, lambda ids: [tokenizer.value.decode(ids)], "decoded binary", "ids"
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | None = None
) -> "Broadcast[Tokenizer]":
    """Broadcast the compiled tokenizer. The file is read on the driver, so executors do not need a copy."""
    file = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return _load_and_broadcast(spark.sparkContext, file, file.stat().st_mtime_ns)


@lru_cache(maxsize=4)
def _load_and_broadcast(
    context: SparkContext, file: Path, _version: int
) -> "Broadcast[Tokenizer]":
    return context.broadcast(
        Tokenizer.compile(json.loads(file.read_text(encoding="utf-8")))
    )


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer compiled to a DFA. `labels` holds each token's bytes, followed by an empty sentinel."""

    transitions: Transitions
    trie: LabelTrie
    labels: pa.BinaryArray
    special_ids: dict[bytes, int]

    @classmethod
    def compile(cls, config: dict) -> "Tokenizer":
        """Compile a parsed tokenizers JSON file. Raises ValueError unless it is plain byte-level BPE."""
        _validate_tokenizer_config(config)
        vocabulary = config["model"]["vocab"]
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        token_to_label = {
            vocabulary[char]: bytes([byte])
            for char, byte in char_to_byte.items()
            if char in vocabulary
        }
        if len(token_to_label) < 256:
            raise ValueError("The vocabulary lacks tokens for some bytes.")

        merges: list[Merge] = []
        for merge in config["model"]["merges"]:
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right, merged = (
                vocabulary[part] for part in (*parts, "".join(parts))
            )
            if (
                left not in token_to_label
                or right not in token_to_label
                or merged in token_to_label
            ):
                raise ValueError(
                    f"Each merge must make a new token of two earlier ones, but {parts} does not."
                )
            token_to_label[merged] = token_to_label[left] + token_to_label[right]
            merges.append((left, right, merged))

        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        vocab_size = max([*vocabulary.values(), *special_ids.values()]) + 1
        transitions = Transitions.compile(merges, vocab_size)
        reachable_tokens = {
            label: token
            for token, label in token_to_label.items()
            if token not in transitions.unreachable
        }
        token_to_label |= {token: label for label, token in special_ids.items()}
        labels = pa.array(
            [token_to_label.get(token, b"") for token in range(vocab_size + 1)],
            pa.binary(),
        )
        return cls(
            transitions,
            LabelTrie.build(reachable_tokens, vocab_size),
            labels,
            special_ids,
        )

    def split(self, texts: pa.Array) -> pretokens.Pretokens:
        return pretokens.split(Texts.of(texts), list(self.special_ids))

    def encode_pretokens(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token."""
        token_ids = to_list_array(
            *tokenize_words(Texts.of(words), self.transitions, self.trie)
        )
        special_indices = pc.index_in(words, pa.array(self.special_ids, words.type))
        if special_indices.null_count == len(words):
            return token_ids
        return pc.coalesce(
            pa.array(
                [[token] for token in self.special_ids.values()], token_ids.type
            ).take(special_indices),
            token_ids,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (offsets, token ids) for the texts. Each distinct pre-token is encoded only once."""
        words = self.split(texts)
        offsets, tokens = from_list_array(
            self.encode_pretokens(words.distinct).take(words.codes)
        )
        return offsets[words.offsets], tokens.to_numpy()

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        offsets, tokens = from_list_array(ids)
        tokens = tokens.cast(pa.int64()).fill_null(-1).to_numpy()
        sentinel_id = len(self.labels) - 1
        byte_offsets, data = from_binary_array(
            self.labels.take(
                np.where((tokens >= 0) & (tokens < sentinel_id), tokens, sentinel_id)
            )
        )
        return to_binary_array(byte_offsets[offsets], data)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalization, affixes or dropout is supported."
        )
