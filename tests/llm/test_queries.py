"""Check the predefined queries on the sample corpus against reference SQL or tokenizer output."""

import hashlib
import zlib
from itertools import accumulate
from math import ceil

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from skylull.llm import queries, queries_sql
from tests.support.comparison import assert_same_table, collect_sorted


@pytest.fixture(scope="module")
def texts(corpus) -> list[tuple[int, str]]:
    table = duckdb.read_parquet(f"{corpus}/documents.parquet")
    return table.select("doc_id, coalesce(text, '')").order("doc_id").fetchall()


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["exact_duplicate_groups", "near_duplicate_groups"])
def test_query_matches_reference_sql(name, spark, corpus):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    reference_sql = getattr(queries_sql, name.upper())
    assert_same_table(getattr(queries, name)(spark, corpus), conn.sql(reference_sql))


def test_round_trip_digests(spark, corpus, texts, piece_model):
    tokenizer = SentencePieceProcessor(piece_model, add_bos=True, add_eos=True)
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text)
        contents = packed(ids), tokenizer.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert collect_sorted(queries.piece_round_trips(spark, corpus)) == expected


def test_token_file_and_piece_checksums(spark, corpus, texts, encode):
    encoded = {doc_id: encode(text) for doc_id, text in texts}
    start_offsets = accumulate((len(ids) + 1 for ids in encoded.values()), initial=0)
    assert collect_sorted(queries.token_file_contents(spark, corpus)) == [
        (doc_id, start, len(ids) + 1, zlib.crc32(packed([*ids, 2])))
        for (doc_id, ids), start in zip(encoded.items(), start_offsets)
    ]

    expected = []
    for doc_id, ids in encoded.items():
        for piece_index, start in enumerate(range(0, len(ids) + 1, 2048)):
            piece = [*ids, 0][start : start + 2048]
            expected.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(packed(piece)))
            )
    pieces = collect_sorted(queries.packed_pieces(spark, corpus))
    assert [piece[:5] for piece in pieces] == expected
    min_sequences = ceil(sum(piece[3] for piece in pieces) / 2048)
    assert len({piece[5] for piece in pieces}) <= 1.01 * min_sequences
