"""Pack documents into training sequences using bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Each partition tokenizes its documents and packs them in input order, with a fixed number of open windows (bins).
Only windows still open at the end of a partition are shuffled, to be merged with those from other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.llm.bpe import broadcast_tokenizer
from clickrefine.llm.kernels.arrays import to_binary_array
from clickrefine.llm.tasks import Batches, Columns, map_batches, sanitised_text
from clickrefine.scratch import stage

ID_BYTES = 4
LEFTOVERS_PER_TASK = 1024
_SEQUENCES_PER_BATCH = 256
_SEQUENCE_SCHEMA = """sequence_id long, is_open boolean, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""

_get_free_space = attrgetter("room")


def pack_sequences(
    docs: DataFrame,
    *,
    end_id: int,
    length: int = 2048,
    pad_id: int = 0,
    open_windows: int = 128,
    max_padding: float = 0.02,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack documents and return one row per sequence: (sequence_id, n_tokens, ids, pieces).

    Each document's tokens are followed by `end_id`, so a null or empty text produces only that id. Every row is
    packed, even if its doc_id is null or duplicated, and other columns are ignored. `ids` holds little-endian
    unsigned 32-bit integers, padded to `length` with `pad_id` unless `n_tokens` is a power of two. `pieces` maps
    document token ranges to offsets in the sequence, and every token belongs to exactly one piece. Sequence ids
    are unique but not consecutive.

    A document is split only if it is longer than a sequence, or to fill a sequence whose unused fraction would
    otherwise exceed `max_padding`. Only the last sequence of each merge task may exceed that limit. Ties between
    windows are broken in FIFO order. Empty input produces no sequences.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("length and open_windows must be positive.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    max_pad_tokens = int(length * max_padding)

    def tokenize_documents(batches: Batches) -> Iterator[Piece]:
        for batch in batches:
            encoded = to_binary_array(*tokenizer.value.encode(batch["text"]))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded.to_pylist()):
                yield Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + end_bytes)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        packer = Packer(length, open_windows, max_pad_tokens)
        sequence_ids = _generate_sequence_ids(phase=0)
        yield from _windows_to_batches(
            packer.place_all(tokenize_documents(batches)), sequence_ids
        )
        yield from _windows_to_batches(packer.open, sequence_ids, is_open=True)

    def merge_leftovers(batches: Batches) -> Iterator[Columns]:
        packer = Packer(length, open_windows, max_pad_tokens)
        sequence_ids = _generate_sequence_ids(phase=1)
        yield from _windows_to_batches(
            packer.place_all(
                Piece(**row) for batch in batches for row in batch.to_pylist()
            ),
            sequence_ids,
        )
        yield from _windows_to_batches(packer.close_all(), sequence_ids)

    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitised_text().alias("text")
    )
    packed = stage(
        map_batches(texts_df, pack_partition, _SEQUENCE_SCHEMA),
        leftovers=F.count_if("is_open"),
    )
    leftover_pieces = (
        explode_pieces(packed.rows.filter("is_open"))
        .repartition(
            packed.measures["leftovers"] // LEFTOVERS_PER_TASK + 1, "sequence_id"
        )
        .sortWithinPartitions(
            F.xxhash64("sequence_id", "offset"), "sequence_id", "offset"
        )
        .select(*Piece._fields)
    )
    sequences = packed.rows.filter("NOT is_open").unionByName(
        map_batches(leftover_pieces, merge_leftovers, _SEQUENCE_SCHEMA)
    )
    padded_ids = F.rpad(
        "ids", length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    ids = F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    return sequences.select("sequence_id", "n_tokens", ids.alias("ids"), "pieces")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of `ids`: (sequence_id, ids, doc_id, start, length, doc_tokens, offset)."""
    piece_ids = F.substring(
        "ids",
        (F.col("offset") * ID_BYTES + 1).cast("int"),
        (F.col("length") * ID_BYTES).cast("int"),
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", piece_ids
    )


class Piece(NamedTuple):
    """A contiguous range of a document's tokens, beginning at token index `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES


@dataclass
class Window:
    """A sequence being packed, with `room` tokens of free space."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of `piece` as fits and return the remainder."""
        n_tokens = min(self.room, piece.length)
        self.pieces.append(piece._replace(ids=piece.ids[: n_tokens * ID_BYTES]))
        self.room -= n_tokens
        return piece._replace(
            start=piece.start + n_tokens,
            ids=memoryview(piece.ids)[n_tokens * ID_BYTES :],
        )


@dataclass
class Packer:
    """A best-fit packer with at most `capacity` open windows, sorted fullest first.

    A window may be closed with up to `slack` tokens of free space.
    """

    length: int
    capacity: int
    slack: int
    open: list[Window] = field(default_factory=list)

    def place_all(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Add each piece to the fullest window it fits in, and yield windows as they close."""
        for piece in pieces:
            while piece.length:
                best_fit_index = bisect_left(
                    self.open, piece.length, key=_get_free_space
                )
                if best_fit_index < len(self.open):
                    window = self.open.pop(best_fit_index)
                elif piece.length >= self.length or len(self.open) < self.capacity:
                    window = Window(self.length)
                elif self.open[0].room <= self.slack:
                    yield self.open.pop(0)
                    continue
                else:
                    window = self.open.pop(0)
                piece = window.take(piece)
                if window.room:
                    insort(self.open, window, key=_get_free_space)
                else:
                    yield window

    def close_all(self) -> Iterator[Window]:
        """Repack the emptiest window into the others until at most one is underfilled, then flush all windows."""
        while len(self.open) > 1 and self.open[-2].room > self.slack:
            emptiest = self.open.pop()
            self.capacity = len(self.open)
            yield from self.place_all(emptiest.pieces)
        yield from self.open


def _generate_sequence_ids(phase: int) -> Iterator[int]:
    return count((2 * TaskContext.get().partitionId() + phase) << 32)


def _windows_to_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], is_open: bool = False
) -> Iterator[Columns]:
    def to_row(window: Window) -> tuple:
        pieces, offset = [], 0
        for piece in window.pieces:
            pieces.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            )
            offset += piece.length
        return (
            next(sequence_ids),
            is_open,
            offset,
            b"".join(piece.ids for piece in window.pieces),
            pieces,
        )

    rows = map(to_row, windows)
    while batch := list(islice(rows, _SEQUENCES_PER_BATCH)):
        yield [list(column) for column in zip(*batch)]
