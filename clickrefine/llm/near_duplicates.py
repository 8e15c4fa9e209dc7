"""Near-duplicate detection with SetSketch.

1. Sketch each document's shingle set. Link documents with identical sets and continue with one representative.
2. Split the registers into LSH bands. Documents that match in a band share a bucket.
3. Within each bucket, cluster documents whose maximum-likelihood similarity estimate, given both sketches and set
   sizes, is not far below the threshold.
4. Within each cluster, verify matches against the full shingle sets, which are built only for clustered documents.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.llm.kernels import setsketch
from clickrefine.llm.kernels.arrays import (
    from_binary_array,
    to_binary_array,
    to_list_array,
)
from clickrefine.llm.kernels.shingles import intersection_sizes, build_shingle_sets
from clickrefine.llm.linking import find_connected_components, link_within_groups
from clickrefine.llm.tasks import (
    Columns,
    unique_column_name,
    sanitised_text,
    with_computed_columns,
)
from clickrefine.operators.joins import lookup, lookup_with_counts
from clickrefine.scratch import Staged, stage, stage_with_cleanup

# Pairs whose estimate is at most this many standard deviations below the threshold are still verified.
SKETCH_REJECTION_THRESHOLD = 5.0
_PAIRS_PER_BATCH = 16_384


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    A pair with similarity s shares no band with probability (1 - s^band_registers)^bands. With the defaults, this
    false negative rate is 2 in a million at the threshold and 5 in a billion at 0.8. Using more and longer bands
    reduces bucket collisions between documents that only share boilerplate.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_registers: int = 5

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def sketch_type(self) -> np.dtype:
        """The binary layout of a sketch: its registers followed by the set size."""
        return np.dtype(
            [
                ("registers", setsketch.REGISTER_DTYPE, (self.registers,)),
                ("size", np.int32),
            ]
        )


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row. Only `doc_id` and `text` are read.

    `component_id` is the smallest ID in the document's connected component, and `kept` is true if it equals `doc_id`.
    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle becomes a single
    shingle. Null texts and texts without words have no shingles and are never linked. Rows with a null ID are never
    linked and are always kept. Rows with the same ID share the edges of all their texts, and duplicate rows get the
    same result. The similarity threshold is inclusive. Texts are never truncated, and empty input produces empty
    output.
    """

    def compute_sketches(texts: pa.Array) -> Columns:
        offsets, shingles = build_shingle_sets(texts, settings.shingle_words)
        sketches = np.empty(len(texts), settings.sketch_type)
        sketches["registers"] = setsketch.build_sketches(
            offsets, shingles, settings.registers
        )
        sketches["size"] = sizes = np.diff(offsets)
        digests = [
            hashlib.sha256(shingles[start:end]).digest()
            for start, end in zip(offsets, offsets[1:])
        ]
        return (
            sizes,
            digests,
            to_binary_array(
                np.arange(len(texts) + 1) * sketches.itemsize, sketches.view(np.uint8)
            ),
        )

    def assign_components() -> DataFrame:
        texts = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), sanitised_text().alias("text")
        )
        sketched = with_computed_columns(
            texts,
            compute_sketches,
            "n_shingles long, digest binary, sketch binary",
            "text",
        )
        documents = stage(sketched.drop("text")).rows
        linkable = documents.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        aggregations = F.min("doc_id").alias("doc_id"), F.count("*").alias("count")
        distinct_sets = stage(linkable.groupBy("digest", "sketch").agg(*aggregations))

        representatives = distinct_sets.rows.filter("count > 1").selectExpr(
            "digest", "doc_id AS b", "count"
        )
        duplicate_edges = lookup_with_counts(
            linkable.selectExpr("digest", "doc_id AS a"), representatives, ["digest"]
        ).select("a", "b")
        clusters = stage_with_cleanup(
            lambda: _find_candidate_clusters(
                texts, distinct_sets.rows.select("doc_id", "sketch"), settings
            )
        )
        components = find_connected_components(
            duplicate_edges.unionByName(
                _verify_candidate_pairs(texts, clusters, settings)
            )
        )
        joined = lookup(
            documents.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
        )
        return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))

    return stage_with_cleanup(assign_components).rows.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, unchanged and deduplicated on (doc_id, text)."""
    duplicates = (
        find_near_duplicates(docs, settings)
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    needs_dedup_col = unique_column_name(docs, "repeats")
    doc_id = (
        F.col("doc_id").cast(docs.select("doc_id").schema[0].dataType).alias("doc_id")
    )
    duplicate_flags = stage(
        duplicates.select(doc_id, F.col("kept").alias(needs_dedup_col)),
        repeats=F.count_if(needs_dedup_col),
    )
    flagged = lookup(docs, duplicate_flags, ["doc_id"], "left")
    deduplicated = flagged.filter(F.col(needs_dedup_col).isNull())
    if duplicate_flags.measures["repeats"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter(needs_dedup_col).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(needs_dedup_col).to(docs.schema.toNullable())


def _find_candidate_clusters(
    texts: DataFrame, sketches: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return (doc_id, group, standing) for documents that are near-duplicate candidates based on their sketches."""
    band_bytes = settings.band_registers * np.dtype(setsketch.REGISTER_DTYPE).itemsize
    bands = [
        f"xxhash64({n}, substring(sketch, {1 + n * band_bytes}, {band_bytes}))"
        for n in range(settings.bands)
    ]
    entries = sketches.selectExpr(
        "doc_id", f"explode(array({', '.join(bands)})) AS group"
    )
    buckets = entries.groupBy("group").count().filter("count > 1")
    members = stage(
        lookup_with_counts(entries, buckets, ["group"], rarely_found=True)
    ).rows

    # A document in many large buckets is central to its cluster. The hash term breaks ties consistently across groups.
    pivot_priority = F.sum("count") + F.xxhash64("doc_id") / 2.0**64
    priorities = stage(members.groupBy("doc_id").agg(pivot_priority.alias("standing")))
    payloads = sketches.withColumnRenamed("sketch", "payload")
    documents = stage(lookup(payloads, priorities, ["doc_id"], rarely_found=True))
    compute_bounds = partial(_compute_similarity_bounds, texts, settings)
    edges = link_within_groups(
        members.select("group", "doc_id"),
        documents,
        _SketchSimilarity(settings),
        compute_bounds,
    )
    return (
        find_connected_components(edges)
        .withColumnRenamed("component_id", "group")
        .join(priorities.join_side(), "doc_id")
    )


def _verify_candidate_pairs(
    texts: DataFrame, clusters: Staged, settings: NearDuplicateConfig
) -> DataFrame:
    def compute_shingles(column: pa.Array) -> Columns:
        return [to_binary_array(*build_shingle_sets(column, settings.shingle_words))]

    clustered = lookup(
        texts, clusters.narrowed("doc_id", "standing"), ["doc_id"], rarely_found=True
    ).distinct()
    documents = stage(
        with_computed_columns(
            clustered, compute_shingles, "payload binary", "text"
        ).drop("text")
    )
    members = clusters.rows.select("group", "doc_id")
    compute_bounds = partial(_compute_similarity_bounds, texts, settings)
    return link_within_groups(
        members,
        documents,
        _ExactJaccardSimilarity(settings.min_percent),
        compute_bounds,
    )


def _compute_similarity_bounds(
    texts: DataFrame, settings: NearDuplicateConfig, ids: DataFrame
) -> DataFrame:
    """Compute size bounds for cross-component matches. See `linking.SimilarityBounds`.

    A shingle that is unique to one component cannot be in an intersection across components. This prunes the typical
    large groups without any comparisons: pages that share boilerplate but not content, variants of one text that
    each fall just below the threshold, and copies of two texts that narrowly fail to match.
    """

    def compute_shingles(column: pa.Array) -> Columns:
        offsets, shingles = build_shingle_sets(column, settings.shingle_words)
        return np.diff(offsets), to_list_array(offsets, shingles.view(np.int64))

    selected = lookup(texts, ids, ["doc_id"], rarely_found=True).distinct()
    shingle_sets = with_computed_columns(
        selected, compute_shingles, "size long, shingles array<long>", "text"
    ).drop("text")
    with_row_ids = stage(
        shingle_sets.withColumn("row_no", F.monotonically_increasing_id())
    ).rows
    entries = with_row_ids.select(
        "row_no", "component_id", F.explode("shingles").alias("shingle")
    )
    is_cross_component = F.min("component_id") < F.max("component_id")
    shared_shingles = (
        entries.groupBy("shingle")
        .agg(is_cross_component.alias("crosses"), F.count("*").alias("count"))
        .filter("crosses")
    )
    shared_counts = (
        lookup_with_counts(
            entries, shared_shingles, ["shingle"], "left_semi", rarely_found=True
        )
        .groupBy("row_no")
        .count()
    )
    percent = settings.min_percent
    return (
        with_row_ids.join(shared_counts, "row_no")
        .withColumn("reach", F.expr(f"count * {100 + percent} div {percent} - size"))
        .filter(f"100 * reach >= {percent} * size")
        .groupBy("doc_id")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )


@dataclass(frozen=True)
class _SketchSimilarity:
    """Approximate, sketch-based check of whether two sets could meet the similarity threshold."""

    settings: NearDuplicateConfig

    def of_pairs(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return self._possible(self._sketches(left), self._sketches(right))

    def of_tile(self, payloads: pa.Array, query_indices: np.ndarray) -> np.ndarray:
        sketches = self._sketches(payloads)
        registers = sketches["registers"]
        may_match = np.zeros((len(query_indices), len(sketches)), bool)
        batch_size = _PAIRS_PER_BATCH // len(sketches) + 1
        for start in range(0, len(query_indices), batch_size):
            # Prefilter on the number of equal registers: a less accurate estimate, but cheap and rules out most pairs.
            rows = query_indices[start : start + batch_size]
            equal_counts = (registers[rows, None] == registers).sum(
                axis=2, dtype=np.uint16
            )
            equal_counts[np.arange(len(rows)), rows] = 0
            left, right = np.nonzero(
                equal_counts
                >= self._floor(SKETCH_REJECTION_THRESHOLD + 1) * self.settings.registers
            )
            if len(left):
                may_match[start + left, right] = self._possible(
                    sketches[rows[left]], sketches[right]
                )
        return may_match

    def _possible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        likelihood = setsketch.JointLikelihood(
            left["registers"], left["size"], right["registers"], right["size"]
        )
        passes_size_filter = likelihood.greatest >= self.settings.min_percent / 100
        return passes_size_filter & (
            likelihood.estimates() >= self._floor(SKETCH_REJECTION_THRESHOLD)
        )

    def _floor(self, num_stddevs: float) -> float:
        threshold = self.settings.min_percent / 100
        return threshold - max(
            num_stddevs
            * math.sqrt(threshold * (1 - threshold) / self.settings.registers),
            0.01,
        )

    def _sketches(self, payloads: pa.Array) -> np.ndarray:
        return from_binary_array(payloads, self.settings.sketch_type)[1]


@dataclass(frozen=True)
class _ExactJaccardSimilarity:
    """Exact check of whether two sets meet the Jaccard similarity threshold."""

    min_percent: int

    def of_pairs(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        (left_offsets, left_shingles), (right_offsets, right_shingles) = (
            from_binary_array(left, np.uint64),
            from_binary_array(right, np.uint64),
        )
        pairs = zip(
            np.split(left_shingles, left_offsets[1:-1]),
            np.split(right_shingles, right_offsets[1:-1]),
        )
        overlaps = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        return self._reached(overlaps, np.diff(left_offsets) + np.diff(right_offsets))

    def of_tile(self, payloads: pa.Array, query_indices: np.ndarray) -> np.ndarray:
        offsets, shingles = from_binary_array(payloads, np.uint64)
        sizes = np.diff(offsets)
        return self._reached(
            intersection_sizes(offsets, shingles, query_indices),
            sizes[query_indices, None] + sizes,
        )

    def _reached(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= self.min_percent * (size_sums - overlaps)
