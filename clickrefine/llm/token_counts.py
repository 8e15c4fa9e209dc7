"""Count tokens without materialising token ids, by tokenizing each distinct pre-token in the corpus once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.llm.bpe import broadcast_tokenizer
from clickrefine.llm.kernels.arrays import list_sums, parent_indices, to_list_array
from clickrefine.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    sanitised_text,
    with_computed_columns,
)
from clickrefine.scratch import BROADCAST_BYTES, Staged, stage

_ENTRY_BYTES = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row, including null and duplicate ids. Other columns are ignored.

    `n_tokens` is the number of ids `bpe.encode` would produce for the full text, without truncation. Null and
    empty texts have 0 tokens, and empty input produces empty output.

    Each document's pre-token frequencies are joined to the token counts in the corpus vocabulary. Frequent
    pre-tokens would be hot keys in that join, so they are broadcast and summed map-side; only rare ones are
    shuffled. `broadcast_bytes` limits the size of the broadcast and does not affect the result.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = docs.select("doc_id", sanitised_text().alias("text"))
    vocabulary = _build_vocabulary(texts, tokenizer)

    # Give each pre-token a byte budget proportional to its frequency, so the total fits the broadcast limit.
    relative_frequency = F.col("frequency") / (vocabulary.measures["occurrences"] or 1)
    is_frequent = (
        F.octet_length("pretoken") + _ENTRY_BYTES
        <= relative_frequency * broadcast_bytes
    )
    frequent_vocab = (
        vocabulary.rows.filter(is_frequent).select("pretoken", "pieces").toArrow()
    )
    partial_counts = _count_frequent_tokens(
        texts, tokenizer, docs.sparkSession.sparkContext.broadcast(frequent_vocab)
    )

    rare_counts = (
        partial_counts.select("row_no", F.inline("rare"))
        .join(
            vocabulary.rows.filter(~is_frequent).select("pretoken", "pieces"),
            "pretoken",
        )
        .groupBy("row_no")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = F.col("frequent_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return partial_counts.join(rare_counts, "row_no", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _build_vocabulary(texts: DataFrame, tokenizer: Broadcast) -> Staged:
    """Return each distinct `pretoken` with its corpus `frequency` and token count (`pieces`)."""

    def count_pretokens(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            pretokens = tokenizer.value.split(batch["text"])
            yield pretokens.distinct, np.bincount(pretokens.codes)

    def count_pieces(pretokens: pa.Array) -> Columns:
        return [tokenizer.value.encode_pretokens(pretokens).value_lengths()]

    batch_counts = map_batches(
        texts.select("text"), count_pretokens, "pretoken binary, frequency long"
    )
    frequencies = batch_counts.groupBy("pretoken").agg(
        F.sum("frequency").alias("frequency")
    )
    return stage(
        with_computed_columns(frequencies, count_pieces, "pieces int", "pretoken"),
        occurrences=F.sum("frequency"),
    )


def _count_frequent_tokens(
    texts: DataFrame, tokenizer: Broadcast, frequent_vocab: Broadcast
) -> DataFrame:
    """For each row, sum the token counts of its frequent pre-tokens and list the frequencies of its `rare` ones."""

    def count_batch(text_array: pa.Array) -> Columns:
        pretokens = tokenizer.value.split(text_array)
        vocab_indices = pc.index_in(
            pretokens.distinct, frequent_vocab.value["pretoken"]
        )
        piece_counts = (
            frequent_vocab.value["pieces"]
            .take(vocab_indices)
            .fill_null(0)
            .to_numpy()[pretokens.codes]
        )
        rare_indices = np.flatnonzero(piece_counts == 0)
        packed_keys, frequency = np.unique(
            parent_indices(pretokens.offsets)[rare_indices] << 32
            | pretokens.codes[rare_indices],
            return_counts=True,
        )
        offsets = np.searchsorted(packed_keys >> 32, np.arange(len(text_array) + 1))
        entries = {
            "pretoken": pretokens.distinct.take(packed_keys & 0xFFFFFFFF),
            "frequency": frequency,
        }
        return list_sums(piece_counts, pretokens.offsets), to_list_array(
            offsets, entries
        )

    schema = (
        "frequent_tokens long, rare array<struct<pretoken: binary, frequency: long>>"
    )
    texts_with_size = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    partial_counts = with_computed_columns(
        texts_with_size, count_batch, schema, "text"
    ).drop("text")
    # Materialise row numbers before using them, so a task retry cannot change them.
    return stage(
        partial_counts.withColumn("row_no", F.monotonically_increasing_id())
    ).rows
