import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.packing import (
    pack_best_fit,
    split_into_pieces,
    assemble_sequences,
    pack_pieces,
)
from panelcast.llm.queries import packed_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    decode_token_ids,
    documents,
    generate_text,
    with_clashing_columns,
)


def check_sequence_lengths(pieces, capacity) -> list[int]:
    """Assert that each sequence's pieces are contiguous and within capacity, and return the sequence lengths."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    sequence_lengths = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total <= capacity
        sequence_lengths.append(total)
    return sequence_lengths


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_segment_tree_best_fit_matches_linear_scan(case):
    capacity, lengths = case
    free_space = []
    for length, sequence, offset in zip(
        lengths, *pack_best_fit(lengths, capacity), strict=True
    ):
        if not any(free >= length for free in free_space):
            free_space.append(capacity)
        assert (
            free_space[sequence]
            == capacity - offset
            == min(free for free in free_space if free >= length)
        )
        free_space[sequence] -= length


def test_edge_case_rows_split_only_when_too_long_and_round_trip(
    spark, vocabulary, encode
):
    boundary_rows = [(20 + count, "word " * count) for count in (62, 63, 64, 127, 128)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *boundary_rows,
        (None, "no id"),
        (30, "twice"),
        (30, "twice"),
        (31, generate_text(1, 40_000)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            with_clashing_columns(documents(spark, rows)), vocabulary, 64
        ),
        64,
        300,
    )
    pieces = packed_df.collect()
    expected = Counter(
        (doc_id, start // 64, start, tuple(ids[start : start + 64]))
        for doc_id, ids in ((doc_id, encode(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, tuple(decode_token_ids(row.ids)))
            for row in pieces
        )
        == expected
    )
    check_sequence_lengths(pieces, 64)
    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length]
        == decode_token_ids(row.ids)
        for row in pieces
    )


def test_packs_longest_pieces_first_and_breaks_ties_by_id(spark):
    rows = [(4, 0, 3, "x", 9), (3, 0, 3, "x", 9), (2, 0, 7, "x", 9), (1, 0, 6, "x", 9)]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, tag string, offset long"
    )
    placements = {
        row.doc_id: (row.sequence_id, row.offset, row.tag)
        for row in pack_pieces(pieces_df, 10).collect()
    }
    assert placements == {
        2: (0, 0, "x"),
        3: (0, 7, "x"),
        1: (1, 0, "x"),
        4: (1, 6, "x"),
    }


def test_sample_corpus_packing_is_near_optimal(spark, small_dir, encode):
    pieces = packed_pieces(spark, small_dir).collect()
    sequence_lengths = check_sequence_lengths(pieces, 4096)
    assert len(sequence_lengths) <= sum(sequence_lengths) // 4096 + 2
    ids = {
        row["doc_id"]: encode(row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    assert sum(sequence_lengths) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][:4096], "<u4").tobytes()
        )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_raises_on_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            10,
        )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), vocabulary, 64), 64
        ).collect()
        == []
    )
