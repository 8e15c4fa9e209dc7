"""Corpus-wide substring deduplication.

Each text is parsed into a hierarchy of symbols by recompression. Three passes over the corpus then compare them at
increasingly fine granularity.

1. A high-level symbol represents a passage of several word windows. In every occurrence after the first, all of
   those windows are duplicates. This resolves the bulk of long duplicates.
2. A low-level symbol (an anchor) is shared by all identical windows, with roughly one anchor per seven words. A
   window whose anchor occurs only once cannot be a duplicate. This rules out most of the remaining text.
3. The remaining candidate windows are compared individually by 128-bit fingerprint.

Symbols are matched with aggregations and salted joins to tolerate skew, such as a passage in a third of all documents.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.llm.kernels import recompression
from clickrefine.llm.kernels.arrays import (
    coverage_mask,
    from_list_array,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from clickrefine.llm.kernels.stretches import Stretches
from clickrefine.llm.kernels.text import Spans, Texts, window_hashes
from clickrefine.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    unique_column_name,
    sanitised_text,
    with_computed_columns,
)
from clickrefine.operators.joins import Salting, lookup, lookup_with_counts
from clickrefine.scratch import Staged, stage, stage_with_cleanup

WINDOW_WORDS = 20
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that duplicates one starting earlier in the corpus.

    "Earlier" means in a document with a smaller doc_id, or at a smaller offset in the same text. Duplicates are
    detected on the original input. Words are split on ASCII whitespace, and the remaining text keeps its spacing.
    Adds `n_words` (before removal), `n_removed` and `removed` (zero-based, end-exclusive word spans).

    Null texts and texts shorter than a window are unchanged. Rows with the same id and text are treated as one
    document and get the same result. Different texts with the same id are ordered by hash, and null ids sort last.
    Texts are never truncated. Existing columns with the output names are overwritten and all others are preserved.
    Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    removals = stage_with_cleanup(lambda: _find_removal_spans(docs, window))
    join_keys = [
        unique_column_name(docs, "id_hash"),
        unique_column_name(docs, "text_hash"),
    ]
    keyed_docs = docs.drop("removed").withColumns(
        dict(zip(join_keys, _document_join_keys()))
    )
    annotated = _join_to_documents(
        keyed_docs, removals.renamed(*join_keys, "removed"), join_keys, "left"
    ).drop(*join_keys)
    annotated = annotated.withColumn(
        "removed", F.coalesce("removed", F.array().cast(_SPANS_SCHEMA))
    )

    remaining_col = unique_column_name(docs, "rest")
    deduplicated = with_computed_columns(
        annotated,
        _remove_spans,
        f"n_words long, n_removed long, {remaining_col} string",
        sanitised_text(),
        "removed",
    )
    return deduplicated.withColumn("text", F.coalesce(remaining_col, "text")).drop(
        remaining_col
    )


def _document_join_keys() -> list[Column]:
    """Return null-safe join keys that identify a document by the hashes of its id and text."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _join_to_documents(
    docs: DataFrame, lookup_table: Staged, join_keys: list[str], how: str
) -> DataFrame:
    """Join `lookup_table` to `docs`. A hot key implies a hot id, so skew is detected without reading the texts."""
    return lookup(
        docs,
        lookup_table,
        join_keys,
        how,
        hot_keys=lambda: Salting.of(docs, join_keys[:1]),
    )


def _find_removal_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return (id_hash, text_hash, removed) for each document that has words to remove."""

    def compute_removal_spans(
        confirmed: pa.ListArray,
        unresolved: pa.ListArray,
        first_occurrences: pa.ListArray,
    ) -> Columns:
        duplicates = Stretches.of(confirmed) | (
            Stretches.of(unresolved) - Stretches.of(first_occurrences)
        )
        return [duplicates.lengthened(window - 1).to_column(len(confirmed))]

    texts = docs.select(
        "doc_id", *_document_join_keys(), sanitised_text().alias("text")
    )
    candidates = stage_with_cleanup(
        lambda: _find_duplicate_candidates(_extract_passages_and_anchors(texts, window))
    )
    resolved = candidates.rows.join(
        _find_first_occurrences(texts, candidates, window), "rank", "left"
    )
    spans = with_computed_columns(
        resolved,
        compute_removal_spans,
        f"removed {_SPANS_SCHEMA}",
        "proven",
        "doubtful",
        "originals",
    )
    return spans.where(F.size("removed") > 0).select("id_hash", "text_hash", "removed")


def _extract_passages_and_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Add `row_no` and replace `text` with `passages` and `anchors`, each covering the windows in [start, end)."""

    def parse(text_array: pa.Array) -> Columns:
        words = Texts.of(text_array).words()
        low_level, high_level = recompression.build_symbol_levels(words, window)

        def to_span_lists(fields: list[str], *arrays: np.ndarray) -> pa.ListArray:
            *hash_arrays, batch_starts, counts = arrays
            starts = batch_starts - words.offsets[words.owners[batch_starts]]
            entries = {
                field: hashes.view(np.int64)
                for field, hashes in zip(fields, hash_arrays)
            }
            return to_list_array(
                np.searchsorted(batch_starts, words.offsets),
                entries | {"start": starts, "end": starts + counts},
            )

        return (
            to_span_lists(
                ["high", "low"],
                *recompression.extract_passages(words, high_level, window),
            ),
            to_span_lists(
                ["anchor"], *recompression.compute_anchors(words, low_level, window)
            ),
        )

    schema = """passages array<struct<high: long, low: long, start: int, end: int>>,
        anchors array<struct<anchor: long, start: int, end: int>>"""
    parsed = with_computed_columns(texts, parse, schema, "text").drop("text")
    return stage(parsed.withColumn("row_no", F.monotonically_increasing_id())).rows


def _find_duplicate_candidates(parsed: DataFrame) -> DataFrame:
    """Return documents with confirmed (`proven`) or possible (`doubtful`) duplicates, with `rank` in document order."""

    def merge_spans(confirmed: pa.ListArray, shared: pa.ListArray) -> Columns:
        confirmed_spans = Stretches.of(confirmed).merged()
        return confirmed_spans.to_column(len(confirmed)), (
            Stretches.of(shared) - confirmed_spans
        ).to_column(len(confirmed))

    span = F.struct("start", "end")
    spans_by_doc = (
        _find_duplicate_passages(parsed)
        .select("row_no", span.alias("proven"))
        .unionByName(
            _find_shared_anchors(parsed).select("row_no", span.alias("shared")),
            allowMissingColumns=True,
        )
        .groupBy("row_no")
        .agg(*(F.collect_list(name).alias(name) for name in ("proven", "shared")))
        .join(
            parsed.groupBy("doc_id", "id_hash", "text_hash").agg(
                F.min("row_no").alias("row_no")
            ),
            "row_no",
        )
    )
    merged = with_computed_columns(
        spans_by_doc,
        merge_spans,
        f"proven {_SPANS_SCHEMA}, doubtful {_SPANS_SCHEMA}",
        "proven",
        "shared",
    )
    ordered = stage(merged.drop("shared")).rows.orderBy(
        F.asc_nulls_last("doc_id"), "text_hash"
    )
    return ordered.select(
        "id_hash",
        "text_hash",
        F.monotonically_increasing_id().alias("rank"),
        "proven",
        "doubtful",
    )


def _find_duplicate_passages(parsed: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "start")
    passages = parsed.select("row_no", "doc_id", "text_hash", F.inline("passages"))
    duplicate_hashes = passages.groupBy("high").count().where("count > 1")
    candidates = stage(
        lookup_with_counts(
            passages, duplicate_hashes, ["high"], "left_semi", rarely_found=True
        )
    ).rows
    first_occurrences = candidates.groupBy("high", "low").agg(
        F.min(sort_key).alias("earliest"), F.count("*").alias("count")
    )
    return lookup_with_counts(candidates, first_occurrences, ["high", "low"]).where(
        sort_key > F.col("earliest")
    )


def _find_shared_anchors(parsed: DataFrame) -> DataFrame:
    anchors = parsed.select("row_no", F.inline("anchors"))
    return lookup_with_counts(
        anchors,
        anchors.groupBy("anchor").count().where("count > 1"),
        ["anchor"],
        "left_semi",
    )


def _find_first_occurrences(
    texts: DataFrame, candidates: Staged, window: int
) -> DataFrame:
    """Return, per `rank`, the unresolved windows that are first occurrences. A confirmed duplicate is never first."""

    def compute_fingerprints(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = Texts.of(batch["text"]).words()
            _, starts, ends = _to_batch_spans(batch["doubtful"], words)
            indices = concat_ranges(starts, ends - starts)
            high = window_hashes(words.hashes, window).view(np.int64)
            low = window_hashes(mix64(~words.hashes), window).view(np.int64)
            indices = indices[
                ~pd.Series(high[indices] + words.owners[indices])
                .duplicated()
                .to_numpy()
            ]
            yield high[indices], low[indices], batch["rank"].take(
                words.owners[indices]
            ), indices - words.offsets[words.owners[indices]]

    unresolved = candidates.narrowed("id_hash", "text_hash", "rank", "doubtful")
    candidate_texts = _join_to_documents(
        texts, unresolved, ["id_hash", "text_hash"], "inner"
    ).select("rank", "doubtful", "text")
    return (
        map_batches(
            candidate_texts,
            compute_fingerprints,
            "high long, low long, rank long, start int",
        )
        .groupBy("high", "low")
        .agg(F.min("rank").alias("rank"), F.min_by("start", "rank").alias("start"))
        .groupBy("rank")
        .agg(F.collect_list("start").alias("originals"))
    )


def _remove_spans(column: pa.Array, removed: pa.ListArray) -> Columns:
    """Return each text's word count, removed word count and remaining text (null if nothing was removed)."""
    texts = Texts.of(column)
    words = texts.words()
    offsets, starts, ends = _to_batch_spans(removed, words)
    # Each span includes its trailing whitespace, up to the next word or the end of the text.
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[ends],
        texts.offsets[parent_indices(offsets) + 1],
    )
    byte_starts = words.starts[starts]
    sizes = np.diff(texts.offsets) - list_sums(byte_ends - byte_starts, offsets)
    remaining = to_binary_array(
        lengths_to_offsets(sizes),
        texts.data[~coverage_mask(byte_starts, byte_ends, len(texts.data))],
    )
    changed_indices = pa.array(np.arange(len(texts)), mask=np.diff(offsets) == 0)
    return (
        words.counts,
        list_sums(ends - starts, offsets),
        remaining.take(changed_indices).view(pa.string()),
    )


def _to_batch_spans(spans: pa.ListArray, words: Spans) -> tuple[np.ndarray, ...]:
    """Return the list offsets of `spans`, and the span starts and ends as batch-level word indices."""
    offsets, entries = from_list_array(spans)
    doc_starts = words.offsets[parent_indices(offsets)]
    return (
        offsets,
        doc_starts + entries.field("start").to_numpy(),
        doc_starts + entries.field("end").to_numpy(),
    )
