"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

A pre-token is an English contraction suffix; a run of letters, numbers or other symbols, with an optional leading
space; or a run of whitespace, excluding its last character when more text follows.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from clickrefine.llm.kernels.arrays import to_binary_array
from clickrefine.llm.kernels.text import CharacterClasses, Texts, is_character_start

_LETTER, _NUMBER, _SIGN, _WHITE = range(4)
# Suffixes that form a contraction after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)


def _classify_character(character: str) -> int:
    """Classify a character using the tokenizers library, since its Unicode version may differ from Python's."""
    for char_class, sample in ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!")):
        if len(_PRE_TOKENIZER.pre_tokenize_str(sample + character)) == 1:
            return char_class
    return _WHITE


_CLASSES = CharacterClasses(_classify_character)


@dataclass(frozen=True)
class Pretokens:
    """Dictionary-encoded pre-tokens. Text i consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.BinaryArray


def split(texts: Texts, special_tokens: Sequence[bytes]) -> Pretokens:
    """Split texts into pre-tokens. Special tokens stay whole, and the text on each side is split independently."""
    special_spans = list(_find_token_spans(texts, special_tokens))
    is_segment_edge = np.zeros(len(texts.data) + 1, bool)
    is_segment_edge[texts.offsets] = True
    is_segment_edge[np.array(special_spans, np.int64).ravel()] = True

    is_boundary = _find_run_boundaries(texts.data, is_segment_edge)
    _join_contractions(texts.data, is_segment_edge, is_boundary)
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(boundaries, texts.data).dictionary_encode()
    return Pretokens(
        np.searchsorted(boundaries, texts.offsets),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _find_run_boundaries(data: np.ndarray, is_segment_edge: np.ndarray) -> np.ndarray:
    classes = _CLASSES.of_bytes(data)
    class_changes = (classes[1:] != classes[:-1]) & ~is_segment_edge[1:-1]
    is_boundary = is_segment_edge.copy()
    is_boundary[1:-1] |= class_changes & (data[:-1] != ord(" "))
    last_whitespace = np.flatnonzero(class_changes & (classes[:-1] == _WHITE))
    while (is_continuation := ~is_character_start(data[last_whitespace])).any():
        last_whitespace -= is_continuation
    is_boundary[last_whitespace] = True
    return is_boundary


def _join_contractions(
    data: np.ndarray, is_segment_edge: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_segment_edge[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True


def _find_token_spans(
    texts: Texts, tokens: Sequence[bytes]
) -> Iterator[tuple[int, int]]:
    """Yield the byte range of each token occurrence, using leftmost-longest matching."""
    content = texts.data.tobytes()
    present_tokens = sorted(
        (token for token in tokens if token in content), key=len, reverse=True
    )
    if present_tokens:
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
            yield from (match.span() for match in pattern.finditer(content, start, end))
