"""Toxicity severity scoring using ordinal regression on word and stem features.

All grades share one weight per term and differ only in their thresholds. Weights are non-negative and features are
not normalised by text length, so toxic content is not diluted by a long or otherwise benign text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.llm.examples import sample_labelled_docs
from clickrefine.llm.kernels import ordinal
from clickrefine.llm.kernels.arrays import (
    combine_hashes,
    from_list_array,
    parent_indices,
    to_list_array,
)
from clickrefine.llm.kernels.ordinal import SparseRows
from clickrefine.llm.kernels.scripts import LetterWords
from clickrefine.llm.kernels.text import Spans, Texts
from clickrefine.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    sanitised_text,
    with_computed_columns,
)
from clickrefine.scratch import Staged, stage, temporary_stages

STEM_LENGTHS = (4, 5)
# Additive smoothing: treat each term as if it also appeared in this many average examples.
PRIOR_EXAMPLES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the hashes and weights of terms with non-zero weight, the grades and their thresholds."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    cuts: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        latent = _saturate_counts(_count_terms(texts, self.terms)).times(self.weights)
        return -np.diff(
            ordinal.sigmoid(latent[:, None] - self.cuts), axis=1, prepend=1, append=0
        )


@temporary_stages()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    flag_grades: int = 1,
    max_examples: int = 20_000,
    max_terms: int = 2000,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents graded in `labels` (doc_id, `label`), where 0 is non-toxic.

    Spark selects the `max_terms` terms most associated with high grades, and only their counts are collected.
    `penalty` shrinks uninformative weights to 0. See `sample_labelled_docs` for null and duplicate labels.
    With fewer than two distinct grades, the model always predicts the only grade seen, or 0 if there is none.

    For binary labels, set `flag_grades` above 1 to derive grades. An initial fit scores the flagged examples, which
    are then bucketed into that many quantiles. Examples with tied scores get the same grade.
    """
    sample = sample_labelled_docs(docs, labels, label, max_examples).withColumn(
        "label", F.round("label")
    )
    examples = stage(sample, mean=F.avg("label"))
    terms = _select_top_terms(examples, max_terms)
    counts, grades = _collect_training_data(examples.rows, terms)
    model = _fit_model(terms, counts, grades, penalty)
    if flag_grades > 1 and len(model.terms):
        scores = _saturate_counts(counts).times(
            pd.Series(model.weights, model.terms)
            .reindex(terms, fill_value=0)
            .to_numpy()
        )
        model = _fit_model(
            terms, counts, _assign_grades(scores, grades > 0, flag_grades), penalty
        )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `severity` (expected grade), `grade` (median grade), `score` (probability of a grade above 0)
    and `toxic` (whether `score` is at least 0.5).

    Each row is scored on its full text, without a shuffle. Null and empty texts score like benign ones, and
    duplicate rows get the same scores. A tie for the median resolves to the higher grade. Existing columns with
    the output names are overwritten and all others are preserved. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        grades = broadcast_model.value.grades
        probabilities = broadcast_model.value.probabilities(texts)
        median_indices = (probabilities.cumsum(axis=1) > 0.5).argmax(axis=1)
        return (
            probabilities @ grades,
            grades[median_indices],
            (probabilities @ (grades > 0)).clip(0, 1),
        )

    scored = with_computed_columns(
        docs, predict, "severity double, grade int, score double", sanitised_text()
    )
    return scored.withColumn("toxic", F.col("score") >= 0.5)


def _select_top_terms(examples: Staged, limit: int) -> np.ndarray:
    """Select the terms whose documents exceed the overall mean grade by the most standard errors."""

    def compute_term_stats(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = LetterWords(Texts.of(batch["text"]))
            term_indices, terms = pd.factorize(_hash_word_terms(words).ravel())
            counts = _counted(
                words, term_indices.reshape(len(STEM_LENGTHS) + 1, -1), len(terms)
            )
            grades = batch["label"].to_numpy()[counts.rows]
            yield terms, np.bincount(counts.columns, None, len(terms)), np.bincount(
                counts.columns, grades, len(terms)
            )

    num_examples = examples.row_count
    mean_grade = examples.measures["mean"] or 0
    doc_frequency = F.sum("documents")
    term_score = (F.sum("grades") - doc_frequency * mean_grade) / F.sqrt(
        doc_frequency * (1 - doc_frequency / (num_examples + 1))
    )
    batch_stats = map_batches(
        examples.rows, compute_term_stats, "term long, documents long, grades double"
    ).where("term != 0")
    scored_terms = batch_stats.groupBy("term").agg(
        term_score.alias("excess"), doc_frequency.alias("documents")
    )
    top_terms = (
        scored_terms.where("excess > 0 AND documents > 1")
        .orderBy(F.desc("excess"), "term")
        .limit(limit)
    )
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _collect_training_data(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    def vectorise(texts: pa.Array) -> Columns:
        counts = _count_terms(texts, terms)
        offsets = np.searchsorted(counts.rows, np.arange(len(texts) + 1))
        return to_list_array(offsets, counts.columns), to_list_array(
            offsets, counts.values
        )

    table = (
        with_computed_columns(
            examples, vectorise, "places array<int>, counts array<int>", "text"
        )
        .drop("text")
        .toArrow()
    )
    table = table.sort_by("lot")
    (offsets, term_indices), (_, counts) = (
        from_list_array(table[name].combine_chunks()) for name in ("places", "counts")
    )
    matrix = SparseRows(
        (len(table), len(terms)),
        parent_indices(offsets),
        term_indices.to_numpy(),
        counts.to_numpy(),
    )
    return matrix, table["label"].to_numpy().astype(np.int64)


def _fit_model(
    terms: np.ndarray, counts: SparseRows, grades: np.ndarray, penalty: float
) -> ToxicityModel:
    levels, ranks = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        return ToxicityModel(
            terms[:0], np.zeros(0), np.append(levels, 0)[:1], np.zeros(0)
        )
    ratios = _log_count_ratios(counts, ranks > 0)
    weights, thresholds = ordinal.fit(
        _saturate_counts(counts).scaled(ratios), ranks, penalty
    )
    return ToxicityModel(
        terms[weights > 0], (weights * ratios)[weights > 0], levels, thresholds
    )


def _log_count_ratios(counts: SparseRows, is_flagged: np.ndarray) -> np.ndarray:
    """Return each term's log-count ratio between flagged and unflagged examples, clipped below at 0.

    Scaling features by this ratio (Wang and Manning, 2012) penalises terms that also occur in non-toxic texts.
    """

    def smoothed_frequencies(mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(counts.columns, mask[counts.rows], counts.shape[1])
            / mask.mean()
            + PRIOR_EXAMPLES
        )

    return np.log(
        smoothed_frequencies(is_flagged) / smoothed_frequencies(~is_flagged)
    ).clip(0)


def _assign_grades(
    scores: np.ndarray, is_flagged: np.ndarray, num_grades: int
) -> np.ndarray:
    sorted_scores = np.sort(scores[is_flagged])
    doubled_midranks = np.searchsorted(sorted_scores, scores) + np.searchsorted(
        sorted_scores, scores, side="right"
    )
    return np.where(
        is_flagged, 1 + doubled_midranks * num_grades // (2 * len(sorted_scores)), 0
    )


def _saturate_counts(counts: SparseRows) -> SparseRows:
    """Apply term frequency saturation: a single occurrence maps to 1 and higher counts approach 2."""
    return SparseRows(
        counts.shape,
        counts.rows,
        counts.columns,
        2 * counts.values / (counts.values + 1),
    )


def _count_terms(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    words = LetterWords(Texts.of(texts))
    hashes = _hash_word_terms(words)
    return _counted(
        words,
        pd.Index(terms).get_indexer(hashes.ravel()).reshape(hashes.shape),
        len(terms),
    )


def _hash_word_terms(words: LetterWords) -> np.ndarray:
    """Hash each distinct word and its prefix stems. A stem's hash is 0 if the word is shorter than the stem length."""

    def hash_strings(strings: pa.Array, salt: int) -> np.ndarray:
        texts = Texts.of(strings)
        return combine_hashes(
            Spans(texts, texts.offsets[:-1], texts.offsets[1:]).hashes, salt
        ).view(np.int64)

    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    stem_hashes = [
        hash_strings(pc.utf8_slice_codeunits(words.distinct, 0, n), n)
        * (word_lengths >= n)
        for n in STEM_LENGTHS
    ]
    return np.array([hash_strings(words.distinct, 0), *stem_hashes])


def _counted(
    words: LetterWords, term_indices: np.ndarray, num_terms: int
) -> SparseRows:
    """Build a document-term count matrix from the column indices of each distinct word's terms (-1 if absent)."""
    matched_positions = np.flatnonzero((term_indices >= 0).any(axis=0)[words.codes])
    columns = term_indices[:, words.codes[matched_positions]]
    packed_keys, counts = np.unique(
        (words.spans.owners[matched_positions] << 32 | columns)[columns >= 0],
        return_counts=True,
    )
    return SparseRows(
        (len(words.spans.texts), num_terms),
        packed_keys >> 32,
        packed_keys & 0xFFFFFFFF,
        counts,
    )
