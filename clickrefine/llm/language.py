"""Span-level language identification for mixed-language text.

A word's script restricts the candidates to languages that used that script in the training data. Naive Bayes over
character n-grams scores the candidates, and Viterbi decoding labels the whole text with a penalty for each switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.llm.kernels.arrays import (
    combine_hashes,
    list_sums,
    mix64,
    lengths_to_offsets,
    run_offsets,
    to_list_array,
)
from clickrefine.llm.kernels.scripts import SCRIPT_COUNT, LetterWords
from clickrefine.llm.kernels.text import Texts, code_points, is_character_start
from clickrefine.llm.kernels.viterbi import decode_best_paths
from clickrefine.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    sanitised_text,
    with_computed_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MAX_NGRAM_LENGTH = 4
NGRAM_BUCKETS = 1 << 17
# A language uses a script if at least this fraction of its words is written in it.
MIN_SCRIPT_SHARE = 0.05
# Cap on one word's evidence against a language, in nats, so a single name or loanword cannot start a new span.
WORD_EVIDENCE = 4.0
_EXCLUDED_SCORE = -1e4
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bucket log-probabilities and script usage, ordered by descending language frequency."""

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, words: LetterWords) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's candidate languages and per-word scores, where each word's most likely language scores 0."""
        script_present = np.bincount(words.scripts, minlength=SCRIPT_COUNT) > 0
        candidates = np.union1d(
            [0], np.flatnonzero(self.uses_script[:, script_present].any(axis=1))
        )
        scripts = np.zeros(len(words.distinct), np.int64)
        scripts[words.codes] = words.scripts
        allowed = self.uses_script[candidates][:, scripts]

        buckets, offsets = _compute_ngram_buckets(words.distinct)
        log_likelihoods = [
            np.add.reduceat(
                self.gram_scores[lang].take(buckets).sum(axis=0), offsets[:-1]
            )
            for lang in candidates
        ]
        # Each character appears in n-grams of every length, so the sum overcounts its evidence by that factor.
        scores = np.array(log_likelihoods) / MAX_NGRAM_LENGTH
        scores -= scores.max(axis=0, where=allowed, initial=scores.min(initial=0))
        excluded_scores = np.where(
            allowed.any(axis=0), np.float32(_EXCLUDED_SCORE), np.float32(0)
        )
        return candidates, np.where(
            allowed, np.maximum(scores, -WORD_EVIDENCE), excluded_scores
        ).take(words.codes, axis=1)


def fit_language_model(
    docs: DataFrame, label: str = "lang", *, texts_per_language: int = 10_000
) -> LanguageModel:
    """Fit a model on `text` and the `label` column, ignoring duplicates and rows where either is null.

    Languages with more than `texts_per_language` texts are downsampled to roughly that many by text hash.
    The model uses 0.5 MB per language. Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.filter(F.col(label).isNotNull() & F.col("text").isNotNull())
    labelled = labelled.select(
        F.col(label).cast("string").alias("lang"), sanitised_text().alias("text")
    )
    language_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} holds more than {MAX_LANGUAGES} languages."
        )
    languages = [row.lang for row in language_counts]
    counts = np.zeros((len(languages), NGRAM_BUCKETS + SCRIPT_COUNT), np.float32)
    if languages:
        language_position = F.array_position(F.lit(languages), F.col("lang")).cast(
            "int"
        )
        text_count = F.element_at(
            F.lit([row["count"] for row in language_counts]), language_position
        )
        sampled = labelled.filter(
            F.pmod(F.xxhash64("text"), text_count) < texts_per_language
        )
        training_set = sampled.select(
            (language_position - 1).alias("language"), "text"
        ).distinct()
        partial_counts = map_batches(
            training_set, _count_ngrams_and_scripts, "language int, cell int, n double"
        )
        totals = partial_counts.groupBy("language", "cell").sum("n").toArrow()
        language, feature, n = (column.to_numpy() for column in totals.columns)
        counts[language, feature] = n

    ngram_counts = counts[:, 1:NGRAM_BUCKETS]
    script_counts = counts[:, NGRAM_BUCKETS:]
    frequencies = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    # Use the same smoothing for every language so that unseen n-grams favour none, regardless of sample size.
    background = frequencies.sum(axis=0) / max(len(languages), 1) + 1 / NGRAM_BUCKETS
    gram_scores = np.pad(np.log(frequencies + 0.01 * background), ((0, 0), (1, 0)))
    return LanguageModel(
        languages,
        gram_scores,
        script_counts > MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` to every row, including duplicates, without a shuffle.

    `spans` lists single-language segments as zero-based, end-exclusive character ranges.
    `lang_pred` is the language whose spans contain the most letters, with ties going to the more frequent language.
    `score` is its fraction of the letters times the probability that those spans are in that language. Letters in a
    script that no trained language uses do not contribute, so a text with only such letters gets the most frequent
    language with score 0. Null texts and texts without letters get `und` with score 0, as do all texts if the model
    has no languages.

    Every word is labelled, regardless of text length. Existing columns with the three output names are overwritten
    and all others are preserved. Empty input produces empty output.
    """
    if switch_penalty < 0:
        raise ValueError("switch_penalty must not be negative.")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        lambda texts: _identify_batch(texts, broadcast_model.value, switch_penalty),
        _RESULT_SCHEMA,
        sanitised_text(),
    )


def _identify_batch(column: pa.Array, model: LanguageModel, penalty: float) -> Columns:
    texts = Texts.of(column)
    words = LetterWords(texts)
    if not model.languages or not len(words.spans):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
    candidates, scores = model.word_scores(words)
    languages = pa.array(model.languages).take(candidates)
    text_indices = words.spans.owners
    labels = decode_best_paths(scores, words.spans.offsets, penalty)

    letter_counts = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    known_letter_counts = letter_counts * model.uses_script.any(axis=0)[words.scripts]
    letters_by_language = np.bincount(
        text_indices * len(languages) + labels,
        known_letter_counts,
        len(texts) * len(languages),
    ).reshape(len(texts), -1)
    predicted = letters_by_language.argmax(axis=1)
    letter_fraction = letters_by_language.max(axis=1) / np.maximum(
        list_sums(letter_counts, words.spans.offsets), 1
    )
    matches_prediction = labels == predicted[text_indices]
    log_likelihoods = np.array(
        [
            np.bincount(text_indices, row * matches_prediction, len(texts))
            for row in scores
        ]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidence = likelihoods[predicted, np.arange(len(texts))] / likelihoods.sum(axis=0)

    runs = run_offsets(text_indices, labels)
    first_words, last_words = runs[:-1], runs[1:] - 1
    spans = {
        "lang": languages.take(labels[first_words]),
        "start": _character_positions(
            texts, text_indices[first_words], words.spans.starts[first_words]
        ),
        "end": _character_positions(
            texts, text_indices[first_words], words.spans.ends[last_words]
        ),
    }
    has_letter = pc.match_substring_regex(column, r"\pL")
    return (
        pc.if_else(has_letter, languages.take(predicted), UNDETERMINED),
        pc.if_else(has_letter, letter_fraction * confidence, 0.0),
        to_list_array(np.searchsorted(first_words, words.spans.offsets), spans),
    )


def _character_positions(
    texts: Texts, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    continuation_bytes = np.flatnonzero(~is_character_start(texts.data))
    text_starts = texts.offsets[text_indices]
    return (
        byte_offsets
        - text_starts
        - (
            np.searchsorted(continuation_bytes, byte_offsets)
            - np.searchsorted(continuation_bytes, text_starts)
        )
    )


def _count_ngrams_and_scripts(batches: Batches) -> Iterator[Columns]:
    """Count the occurrences of each n-gram bucket and script per language."""
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            words = LetterWords(
                Texts.of(batch["text"].filter(pc.equal(batch["language"], language)))
            )
            buckets, offsets = _compute_ngram_buckets(words.distinct)
            weights = np.repeat(
                np.bincount(words.codes, minlength=len(words.distinct)),
                np.diff(offsets),
            )
            ngram_counts = sum(
                np.bincount(row, weights, NGRAM_BUCKETS) for row in buckets
            )
            counts = np.append(
                ngram_counts, np.bincount(words.scripts, minlength=SCRIPT_COUNT)
            )
            features = np.flatnonzero(counts)
            yield np.full(len(features), language), features, counts[features]


def _compute_ngram_buckets(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram length and position in " word word ", along with the word offsets.

    N-grams that cross into the next word, and the space unigram, map to bucket 0, which has a score of zero.
    """
    lengths = pc.utf8_length(words).to_numpy()
    codepoints = np.insert(
        code_points(Texts.of(words).data), lengths_to_offsets(lengths)[:-1], ord(" ")
    )
    size = len(codepoints)
    codepoints = np.append(codepoints, [ord(" ")] * MAX_NGRAM_LENGTH).astype(np.uint64)
    is_letter = codepoints != ord(" ")

    hashes = mix64(codepoints[:size])
    within_word = np.ones(size, bool)
    buckets = [(hashes & (NGRAM_BUCKETS - 1)).view(np.int64) * is_letter[:size]]
    for shift in range(1, MAX_NGRAM_LENGTH):
        hashes = combine_hashes(hashes, codepoints[shift : shift + size])
        buckets.append((hashes & (NGRAM_BUCKETS - 1)).view(np.int64) * within_word)
        within_word &= is_letter[shift : shift + size]
    return np.array(buckets), lengths_to_offsets(lengths + 1)
