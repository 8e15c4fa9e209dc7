"""Brute-force reference implementations of the exact operators, written for clarity rather than speed."""

import re
from collections import Counter, defaultdict


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def text_statistics(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_ngrams(
    texts: dict[int, str | None], n: int
) -> dict[int, list[str]]:
    """Return each document's words that are not covered by a previously seen n-gram."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start, ngram in enumerate(word_ngrams(words, n)):
            if ngram in seen:
                removed_positions.update(range(start, start + n))
            seen.add(ngram)
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return remaining_words


def word_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return set(word_ngrams(words, min(5, len(words)))) if words else set()


def duplicate_groups(texts: dict[int, str | None]) -> dict[int, int]:
    """Map each ID to the lowest ID in its connected component, linking pairs with Jaccard similarity >= 0.75."""
    shingle_sets = {doc_id: word_shingles(text) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in texts}
    inverted_index = defaultdict(list)

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted([find_root(doc_id), find_root(other_id)])
                parent[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {doc_id: find_root(doc_id) for doc_id in texts}
