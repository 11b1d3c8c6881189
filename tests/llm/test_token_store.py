import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelcast.llm.queries import stored_tokens
from panelcast.llm.token_store import TokenStore, write_token_store
from panelcast.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    decode_token_ids,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import collect_sorted_rows

ROWS = [
    (-(2**63), "the smallest id"),
    *enumerate(EDGE_CASE_TEXTS),
    (20, "twice"),
    (20, "twice"),
    *((100 + seed**3, generate_text(seed, 150)) for seed in range(30)),
    (10**15, generate_text(99, 20_000)),
    (None, "no id"),
]


@pytest.mark.parametrize("length", [0, 1, 63, 64, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("id_bits", [1, 5, 16, 18])
def test_wavelet_matrix_queries_match_plain_array(length, id_bits):
    rng = np.random.default_rng(length)
    ids = rng.choice([0, 2**id_bits - 1, *rng.integers(2**id_bits, size=10)], length)
    original = WaveletMatrix.of(ids, id_bits)
    matrix = WaveletMatrix(length, original.planes, original.ranks)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    tokens = [*set(ids.tolist()), 1, -1, 2**id_bits]
    assert matrix.count(np.array(tokens)).tolist() == [
        np.count_nonzero(ids == token) for token in tokens
    ]
    for token in tokens:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_store(
        with_clashing_columns(documents(session, ROWS[::-1])),
        vocabulary,
        str(store_dir),
        shard_tokens=700,
    )
    return store_dir


@pytest.fixture(scope="module")
def corpus(encode) -> list[tuple]:
    """Return a (position, token, doc_id, offset) tuple for every token in the corpus."""
    tokens = [
        (token, doc_id, offset)
        for doc_id, text in ROWS
        for offset, token in enumerate(encode(text))
    ]
    return [(position, *token) for position, token in enumerate(tokens)]


def test_edge_case_rows_round_trip_in_id_order_with_one_file_per_shard(
    spark, folder, encode
):
    start = 0
    stored_rows = TokenStore(spark, str(folder)).documents().sort("start").collect()
    for row, (doc_id, text) in zip(stored_rows, ROWS, strict=True):
        assert (row.doc_id, row.start, decode_token_ids(row.ids)) == (
            doc_id,
            start,
            encode(text),
        )
        start += row.n_tokens
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in folder.glob("shards/*.parquet")
    ]
    assert len(rows_per_file) > 8 and set(rows_per_file) == {1}


def test_supports_token_lookup_count_and_search_without_decoding(spark, folder, corpus):
    store = TokenStore(spark, str(folder))
    columns = ("position", "token", "doc_id", "offset")
    positions = [*range(0, len(corpus), 97), len(corpus) - 1]
    tokens_df = store.tokens_at([-1, *positions, len(corpus)])
    assert collect_sorted_rows(tokens_df, *columns) == [
        corpus[position] for position in sorted(set(positions))
    ]
    assert store.tokens_at([]).collect() == []

    counts = Counter(token for _, token, _, _ in corpus)
    tokens = sorted({1, 49_000, 10**6, *(token for token, _ in counts.most_common(2))})
    assert collect_sorted_rows(store.counts(tokens), "token", "count") == [
        (token, counts[token]) for token in tokens
    ]
    assert collect_sorted_rows(store.occurrences(tokens), *columns) == [
        row for row in corpus if row[1] in tokens
    ]


def test_write_raises_if_store_exists(spark, vocabulary, folder):
    with pytest.raises(Exception, match="already exists"):
        write_token_store(documents(spark, [(1, "other")]), vocabulary, str(folder))


def test_empty_input_creates_empty_store(spark, vocabulary, tmp_path):
    assert (
        write_token_store(documents(spark, []), vocabulary, str(tmp_path))
        .documents()
        .collect()
        == []
    )


def test_sample_corpus_round_trips_with_matching_checksums(spark, small_dir, encode):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(encode(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        collect_sorted_rows(
            stored_tokens(spark, small_dir), "doc_id", "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
