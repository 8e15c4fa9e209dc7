from collections import Counter

import numpy as np
import pytest

from clickrefine.llm import packing
from clickrefine.llm.packing import Packer, Piece, pack_sequences, explode_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def pieces_per_window(windows) -> list[list[tuple[int, int]]]:
    return [
        [(piece.doc_id, piece.length) for piece in window.pieces] for window in windows
    ]


def test_packer_uses_best_fit_and_closes_fullest_window():
    packer = Packer(length=10, capacity=2, slack=1)
    assert pieces_per_window(packer.place_all(pieces(6, 7, 2, 5))) == [[(1, 7), (2, 2)]]
    assert pieces_per_window(packer.open) == [[(0, 6)], [(3, 5)]]


def test_splits_piece_to_fill_underfull_window_before_closing():
    packer = Packer(length=10, capacity=1, slack=1)
    assert pieces_per_window(packer.place_all(pieces(6, 6))) == [[(0, 6), (1, 4)]]
    assert packer.open[0].pieces[0][:2] == (1, 4)


@pytest.mark.parametrize(
    "lengths", [[51] * 300, [1] * 999, [100] * 5, [34, 67, 250] * 70, range(1, 400)]
)
def test_at_most_one_window_is_underfull(lengths):
    packer, closed_windows = Packer(length=100, capacity=8, slack=2), []
    for piece in pieces(*lengths):
        closed_windows += packer.place_all([piece])
        assert len(packer.open) <= 8
    closed_windows += packer.close_all()
    assert sum(100 - window.room for window in closed_windows) == sum(lengths)
    assert sum(window.room > 2 for window in closed_windows) <= 1


def test_every_token_is_packed_exactly_once(
    spark, library_tokenizer, draw, long_text, monkeypatch
):
    monkeypatch.setattr(packing, "LEFTOVERS_PER_TASK", 10)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *(generate_prose(draw, draw.randrange(150)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    sequences_df = pack_sequences(
        make_documents_df(spark, rows), end_id=1, length=256, open_windows=8, pad_id=7
    )

    token_ids_by_doc = {
        doc_id: [*library_tokenizer.encode(text or "").ids, 1] for doc_id, text in rows
    }
    position_counts = Counter()
    for piece in explode_pieces(sequences_df).collect():
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert (
            np.frombuffer(piece.ids, "<u4").tolist()
            == token_ids[piece.start : piece.start + piece.length]
        )
        position_counts.update(
            (piece.doc_id, piece.start + offset) for offset in range(piece.length)
        )
    assert position_counts == Counter(
        (doc_id, pos)
        for doc_id, _ in rows
        for pos in range(len(token_ids_by_doc[doc_id]))
    )

    sequences = sequences_df.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_tokens < 251 for row in sequences) <= 3
    for row in sequences:
        end_offsets = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [*(piece.offset for piece in row.pieces), row.n_tokens] == [
            0,
            *end_offsets,
        ]
        padding = 0 if row.n_tokens.bit_count() == 1 else 256 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding


def test_documents_within_sequence_length_are_rarely_split(spark, draw):
    docs_df = make_documents_df(
        spark,
        enumerate(
            generate_prose(draw, int(draw.lognormvariate(4.5, 0.7)))
            for _ in range(2000)
        ),
    )
    assert (
        explode_pieces(pack_sequences(docs_df, end_id=1))
        .filter("start > 0 AND doc_tokens <= 2048")
        .count()
        < 60
    )


def test_ignores_extra_columns_and_handles_empty_input(spark):
    docs_df = make_documents_df(
        spark, [(5, "a", 9, "x")], "sequence_id int, ids string"
    )
    (sequence,) = pack_sequences(docs_df, end_id=1).collect()
    assert (np.frombuffer(sequence.ids, "<u4").tolist(), sequence.pieces) == (
        [64, 1],
        [(5, 0, 2, 2, 0)],
    )
    assert pack_sequences(docs_df.limit(0), end_id=1).collect() == []
