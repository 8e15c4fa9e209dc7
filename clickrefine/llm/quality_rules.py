"""Document quality filtering using two fixed rules and per-group outlier detection on text statistics.

Documents that pass the fixed rules are grouped by `lang` and `source`, with null treated as a regular key value.
Each group's distribution is estimated robustly on deduplicated texts, so low-quality documents do not skew the
baseline. A document is rejected if its Mahalanobis distance from that estimate exceeds a cutoff.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.llm.kernels.arrays import combine_hashes, list_sums
from clickrefine.llm.kernels.text import (
    CAPITAL,
    CHARACTER_KINDS,
    SMALL_LETTER,
    SYMBOL,
    Texts,
    is_whitespace,
    is_character_start,
)
from clickrefine.llm.robust import RobustCovarianceEstimator
from clickrefine.llm.tasks import Columns, sanitised_text, with_computed_columns
from clickrefine.scratch import Staged, stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CONFIDENCE = 0.999_999
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
)

# Feature expressions, each mapped to its minimum standard deviation within a group. Most features are exactly 0
# for most clean documents, so without this floor a single stray symbol would make a document an outlier.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / n_words)": 0.06,
    "asin(sqrt(n_repeat_words / n_words))": 0.18,
    "sqrt(n_dup_lines / n_words)": 0.05,
    "asin(sqrt(n_letters / word_chars))": 0.10,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
}
_ESTIMATOR = RobustCovarianceEstimator(tuple(FEATURES.values()))


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed over the full text (all 0 if null or empty), and `base_failed`.

    Words are split on ASCII whitespace. `word_chars` counts their characters, `n_symbols` counts characters in
    `#*$%&|<>`, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words in a trigram that occurs more than once in the text. `base_failed` is true if a text has fewer than
    `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` of its words are in repeated trigrams.
    """
    stats_df = with_computed_columns(
        docs,
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
        sanitised_text(),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return stats_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def evaluate_quality(docs: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Return doc_id, lang, source, the `add_text_statistics` columns, `distance` and `kept` for every row.

    A row that fails a fixed rule has a null distance and is not kept. Any other row is kept if its distance is
    within the `confidence` quantile for a normally distributed group. Duplicate rows get the same result, the id
    does not affect it, and other columns are ignored. Texts are read once, in full, and are not rejected for length
    if they have at least `MIN_WORDS` words. Empty input produces no rows.
    """
    stats_df = _stage_statistics(docs.select("doc_id", "lang", "source", "text"))
    return _apply_quality_cutoff(
        stats_df.drop("text_hash"), _fit_group_estimates(stats_df), confidence
    )


def drop_poor_quality(docs: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns.

    Text statistics are computed twice, but the texts are not shuffled.
    """
    estimates = _fit_group_estimates(
        _stage_statistics(docs.select("lang", "source", "text"))
    )
    wrapped_df = docs.select(F.struct("*").alias("row")).select(
        "row", "row.lang", "row.source", "row.text"
    )
    return (
        _apply_quality_cutoff(add_text_statistics(wrapped_df), estimates, confidence)
        .where("kept")
        .select("row.*")
    )


def _stage_statistics(docs: DataFrame) -> DataFrame:
    return stage(
        add_text_statistics(docs)
        .withColumn("text_hash", F.xxhash64("text"))
        .drop("text")
    ).rows


def _fit_group_estimates(stats_df: DataFrame) -> Staged:
    family_key = F.to_json(F.struct("lang")).alias("family")
    features_df = stats_df.where("NOT base_failed").select(
        _group_key(), family_key, _feature_vector(), "text_hash"
    )
    return _ESTIMATOR.fit(stage(features_df.distinct().drop("text_hash")).rows)


def _apply_quality_cutoff(
    stats_df: DataFrame, estimates: Staged, confidence: float
) -> DataFrame:
    distances_df = _ESTIMATOR.with_distance(
        stats_df, estimates, _group_key(), _feature_vector(), "distance"
    )
    return distances_df.withColumn(
        "kept",
        F.coalesce(F.col("distance") <= _ESTIMATOR.cutoff(confidence), F.lit(False)),
    )


def _group_key() -> Column:
    return F.to_json(F.struct("lang", "source")).alias("group")


def _feature_vector() -> Column:
    return F.when(~F.col("base_failed"), F.expr(f"array({', '.join(FEATURES)})")).alias(
        "vector"
    )


def _compute_statistics(column: pa.Array) -> Columns:
    texts = Texts.of(column)
    words = texts.words()
    lines = texts.lines()
    char_classes = CHARACTER_KINDS.of_bytes(texts.data)
    char_start_mask = is_character_start(texts.data)

    def count_chars_excluding(mask: np.ndarray) -> np.ndarray:
        return np.diff(texts.offsets) - list_sums(
            mask | ~char_start_mask, texts.offsets
        )

    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate_line = (
        pd.Series(combine_hashes(lines.hashes, lines.owners)).duplicated().to_numpy()
    )
    return (
        words.counts,
        count_chars_excluding(is_whitespace(texts.data)),
        list_sums(char_classes == SYMBOL, texts.offsets),
        list_sums(has_word & is_duplicate_line, lines.offsets),
        list_sums(words.in_repeated_window(3), words.offsets),
        count_chars_excluding(
            (char_classes != SMALL_LETTER) & (char_classes != CAPITAL)
        ),
        list_sums((char_classes == CAPITAL) & char_start_mask, texts.offsets),
    )
