"""A k-nearest-neighbours document quality classifier using latent semantic analysis (LSA) features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.llm.examples import sample_labelled_docs
from clickrefine.llm.kernels.arrays import from_binary_array, to_binary_array
from clickrefine.llm.kernels.text import CHARACTER_KINDS, Texts
from clickrefine.llm.tasks import Columns, sanitised_text, with_computed_columns

WORD_TERMS = 824
# Word shape: first and last character class, one of four length buckets, and whether it is in a repeated trigram.
FORM_TERMS = 5 * 5 * 4 * 2
TERMS = WORD_TERMS + FORM_TERMS
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityModel:
    """The projection from term weights to latent space, and the L2-normalised training vectors with their labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        base_rate = self.labels.mean() if len(self.labels) else 0.5
        scores = np.full(len(texts), base_rate)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(texts) if k else 0, _BLOCK_ROWS):
            similarities = (
                _l2_normalise(
                    _compute_term_weights(texts.slice(start, _BLOCK_ROWS))
                    @ self.projection
                )
                @ self.examples.T
            )
            kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
            rows, nearest = np.nonzero(
                (similarities >= kth_similarity) & (similarities > 0)
            )
            weights = similarities[rows, nearest].astype(np.float64)
            total_weight = np.bincount(rows, weights, len(similarities))
            weighted_votes = np.bincount(
                rows, weights * self.labels[nearest], len(similarities)
            )
            np.divide(
                weighted_votes,
                total_weight,
                out=scores[start : start + _BLOCK_ROWS],
                where=total_weight > 0,
            )
        return scores.clip(0, 1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 8000,
    dimensions: int = 64,
    neighbours: int = 9,
) -> QualityModel:
    """Fit a model on at most `max_examples` documents labelled 0 or 1 in `labels` (doc_id, `label`).

    Term weights (4 KB per document) are collected to the driver and reduced to `dimensions` by truncated SVD. See
    `sample_labelled_docs` for how null and duplicate labels are handled.
    """

    def vectorise(texts: pa.Array) -> Columns:
        return [
            to_binary_array(
                np.arange(len(texts) + 1) * TERMS, _compute_term_weights(texts).ravel()
            )
        ]

    sample_df = with_computed_columns(
        sample_labelled_docs(docs, labels, label, max_examples),
        vectorise,
        "terms binary",
        "text",
    )
    sample_table = sample_df.select("lot", "label", "terms").toArrow().sort_by("lot")
    weights = from_binary_array(sample_table["terms"].combine_chunks(), np.float32)[
        1
    ].reshape(-1, TERMS)

    idf = (
        1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    ).astype(np.float32)
    tfidf = _l2_normalise(weights * idf)
    eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    components = eigenvectors[:, -dimensions:][:, eigenvalues[-dimensions:] > 1e-4]
    projection = (idf[:, None] * components).astype(np.float32)
    return QualityModel(
        projection,
        _l2_normalise(weights @ projection),
        sample_table["label"].to_numpy(),
        neighbours,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the cosine-weighted mean label of the nearest training examples, and `predicted` (score >= 0.5).

    The search is exact (brute force) and needs no shuffle. Examples tied with the k-th neighbour are included. A
    text with no similar examples, such as a null or empty one, gets the mean of all labels, or 0.5 if the model has
    no examples. Texts are never truncated, and duplicate rows are each scored. Existing `score` and `predicted`
    columns are overwritten and all others are preserved. Empty input produces no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored_df = with_computed_columns(
        docs,
        lambda texts: [broadcast_model.value.scores(texts)],
        "score double",
        sanitised_text(),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _compute_term_weights(column: pa.Array) -> np.ndarray:
    """Return square-root term frequencies for each text. Each word contributes two terms: its hash and its shape."""
    texts = Texts.of(column)
    words = texts.words()
    char_classes = CHARACTER_KINDS.of_bytes(texts.data)
    boundary_classes = (
        char_classes[words.starts].astype(np.int64) * 5 + char_classes[words.ends - 1]
    )
    length_buckets = np.searchsorted(
        [2, 5, 16], words.ends - words.starts, side="right"
    )
    word_shapes = (
        boundary_classes * 4 + length_buckets
    ) * 2 + words.in_repeated_window(3)
    term_ids = np.stack(
        [(words.hashes % WORD_TERMS).astype(np.int64), WORD_TERMS + word_shapes]
    )
    counts = np.bincount(
        (words.owners * TERMS + term_ids).ravel(), minlength=len(texts) * TERMS
    )
    return np.sqrt(counts, dtype=np.float32).reshape(-1, TERMS)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
