"""A DFA that accepts exactly the token sequences produced by a list of BPE merges.

Follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). The construction starts
from a single state with a self-loop for every byte. Each merge (u, v) adds an arc uv parallel to every path u v,
copies the target state of u without its arc v, and redirects all arcs u to that copy.

All arcs for a token share one target state, so the transition table needs only one bit per (state, token) pair.
Every byte string matches exactly one path, which is its tokenization.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from clickrefine.llm.kernels.text import Texts

NO_TOKEN = -1
_START_STATE = 0
# Table rows are split into 1024-bit pages, shared copy-on-write between a state and its copies.
_PAGE_SHIFT = 10
_PAGE_BITS = 1 << _PAGE_SHIFT
# With this many words or fewer remaining, a vectorized step costs more than one scalar step per word.
FEW_WORDS = 24

Merge = tuple[int, int, int]


@dataclass(frozen=True)
class Transitions:
    """DFA transition table. Token-indexed arrays end with an entry for `NO_TOKEN`, which targets the start state."""

    target: np.ndarray
    column: np.ndarray
    page_numbers: np.ndarray
    pages: np.ndarray
    unreachable: frozenset[int]

    @classmethod
    def compile(cls, merges: Sequence[Merge], vocab_size: int) -> "Transitions":
        """Build the table by applying each (left, right, merged) rule in priority order."""
        column, width = _columns(merges, vocab_size)
        pages = [(1 << _PAGE_BITS) - 1]
        rows = np.zeros((len(merges) + 1, (vocab_size >> _PAGE_SHIFT) + 1), np.int32)
        target = [_START_STATE] * (vocab_size + 1)
        unreachable = set()
        for new_state, (left, right, merged) in enumerate(merges, 1):
            # Arcs that later merges add alongside `right` must be absent wherever `right` is absent.
            start = column[right]
            end = column[right] + width[right]
            width[left] -= width[merged]
            rows[new_state] = rows[target[left]]
            has_path = (
                pages[rows[new_state, start >> _PAGE_SHIFT]] >> (start % _PAGE_BITS) & 1
            )
            if not has_path or left in unreachable or right in unreachable:
                unreachable.add(merged)
                continue
            for page in range(start >> _PAGE_SHIFT, ((end - 1) >> _PAGE_SHIFT) + 1):
                low = max(start - page * _PAGE_BITS, 0)
                high = min(end - page * _PAGE_BITS, _PAGE_BITS)
                pages.append(pages[rows[new_state, page]] & ~((1 << high) - (1 << low)))
                rows[new_state, page] = len(pages) - 1
            target[merged], target[left] = target[right], new_state

        states, targets = np.unique(target, return_inverse=True)
        bits = b"".join(page.to_bytes(_PAGE_BITS // 8, "little") for page in pages)
        page_table = np.frombuffer(bits, np.uint8).reshape(len(pages), -1)
        page_numbers = rows[states].astype(np.min_scalar_type(len(pages)))
        return cls(
            targets,
            np.array([*column, 0]),
            page_numbers,
            page_table,
            frozenset(unreachable),
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        columns = self.column[tokens]
        cells = self.pages[
            self.page_numbers[states, columns >> _PAGE_SHIFT],
            (columns & (_PAGE_BITS - 1)) >> 3,
        ]
        return ((cells >> (columns & 7)) & 1).astype(bool) & (tokens != NO_TOKEN)

    def may_follow(self, previous: int, token: int) -> bool:
        """Return whether the target state of `previous` has an arc for `token`. Scalar version of `has_arc`."""
        page, bit = divmod(self.column.item(token), _PAGE_BITS)
        cell = self.pages.item(
            self.page_numbers.item(self.target.item(previous), page), bit >> 3
        )
        return bool(cell >> (bit & 7) & 1)


def _columns(merges: Sequence[Merge], vocab_size: int) -> tuple[list[int], list[int]]:
    """Order the table's columns so that the arcs removed by each merge form a contiguous range.

    Each token is followed by all tokens that extend it to the right, latest merge first. Returns each token's
    column index and the number of columns occupied by the token and its extensions.
    """
    width, relative_offset = [1] * vocab_size, {}
    for left, _, merged in reversed(merges):
        relative_offset[merged] = width[left]
        width[left] += width[merged]
    column, next_column = [0] * vocab_size, 0
    for token in range(vocab_size):
        if token not in relative_offset:
            column[token], next_column = next_column, next_column + width[token]
    for left, _, merged in merges:
        column[merged] = column[left] + relative_offset[merged]
    return column, width


@dataclass(frozen=True)
class LabelTrie:
    """Trie for prefix matching of arc labels. A node's child for a byte is `slots[base[node] + byte]`."""

    base: np.ndarray
    slots: np.ndarray
    parent: np.ndarray
    longest_token: np.ndarray
    next_shorter: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, tokens: Mapping[bytes, int], vocab_size: int) -> "LabelTrie":
        prefixes = sorted(
            {label[:size] for label in tokens for size in range(len(label) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        parent = np.array(
            [-1, *(prefix_to_node[prefix[:-1]] for prefix in prefixes[1:])], np.int32
        )
        last_byte = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_byte = np.full(len(prefixes), 255)
        max_byte = np.zeros(len(prefixes), int)
        np.minimum.at(min_byte, parent[1:], last_byte)
        np.maximum.at(max_byte, parent[1:], last_byte)
        spans = np.maximum(max_byte - min_byte + 1, 0)
        base = 256 + np.cumsum(spans) - spans - min_byte
        slots = np.zeros(spans.sum() + 512, np.int32)
        slots[base[parent[1:]] + last_byte] = np.arange(1, len(prefixes))

        longest_token = np.full(len(prefixes), NO_TOKEN, np.int32)
        next_shorter = np.full(vocab_size + 1, NO_TOKEN)
        lengths = np.zeros(vocab_size + 1, np.int64)
        for node, prefix in enumerate(prefixes[1:], 1):
            longest_token[node] = token = tokens.get(
                prefix, longest_token[parent[node]]
            )
            if prefix in tokens:
                next_shorter[token], lengths[token] = longest_token[parent[node]], len(
                    prefix
                )
        return cls(
            base.astype(np.int32), slots, parent, longest_token, next_shorter, lengths
        )

    def longest_labels(self, words: Texts) -> np.ndarray:
        """Return the longest token that matches at each byte position without crossing a word boundary."""
        is_mid_word = np.ones(len(words.data) + 1, bool)
        is_mid_word[words.offsets] = False
        deepest_nodes = np.zeros(len(words.data), np.int32)
        starts = np.arange(len(words.data))
        nodes = deepest_nodes.copy()
        depth = 0
        while len(starts):
            children = self.slots.take(
                self.base.take(nodes) + words.data[depth:].take(starts)
            )
            has_child = self.parent.take(children) == nodes
            deepest_nodes[starts] = np.where(has_child, children, nodes)
            depth += 1
            active = np.flatnonzero(has_child & is_mid_word[depth:].take(starts))
            starts = starts.take(active)
            nodes = children.take(active)
        return self.longest_token.take(deepest_nodes)


def tokenize_words(
    words: Texts, transitions: Transitions, trie: LabelTrie
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the words and return (offsets, token ids). Every word must be non-empty.

    Words are processed in lockstep. Each takes the longest token that its state has an arc for, and backtracks
    if there is none. Every prefix has a unique path, so no position is entered twice and the runtime is linear.
    The last few words, which may be very long, are finished in a scalar loop.
    """
    longest_match = np.append(trie.longest_labels(words), NO_TOKEN)
    selected = np.full(len(words.data), NO_TOKEN)
    incoming_tokens = selected.copy()
    cursors = words.offsets[:-1].copy()
    ends = words.offsets[1:]
    candidates = longest_match[cursors]
    while len(cursors) > FEW_WORDS:
        backtracking = np.flatnonzero(candidates == NO_TOKEN)
        reverted_tokens = incoming_tokens[cursors[backtracking]]
        cursors[backtracking] -= trie.lengths[reverted_tokens]
        candidates[backtracking] = trie.next_shorter[reverted_tokens]

        can_advance = transitions.has_arc(
            transitions.target[incoming_tokens[cursors]], candidates
        )
        selected[cursors] = accepted = np.where(can_advance, candidates, NO_TOKEN)
        cursors += trie.lengths[accepted]
        active = cursors < ends
        advanced = np.flatnonzero(can_advance & active)
        incoming_tokens[cursors[advanced]] = accepted[advanced]
        candidates = np.where(
            can_advance, longest_match[cursors], trie.next_shorter[candidates]
        )
        active = np.flatnonzero(active)
        cursors = cursors[active]
        ends = ends[active]
        candidates = candidates[active]

    for cursor, word_end, candidate in zip(
        cursors.tolist(), ends.tolist(), candidates.tolist()
    ):
        while cursor < word_end:
            previous = incoming_tokens.item(cursor)
            if candidate == NO_TOKEN:
                selected[cursor] = NO_TOKEN
                cursor = cursor - trie.lengths.item(previous)
                candidate = trie.next_shorter.item(previous)
            elif transitions.may_follow(previous, candidate):
                selected[cursor] = candidate
                cursor += trie.lengths.item(candidate)
                if cursor < word_end:
                    incoming_tokens[cursor], candidate = candidate, longest_match.item(
                        cursor
                    )
            else:
                candidate = trie.next_shorter.item(candidate)
    positions = np.flatnonzero(selected != NO_TOKEN)
    return np.searchsorted(positions, words.offsets), selected[positions].astype(
        np.int32
    )
