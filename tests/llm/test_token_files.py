import shutil
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from skylull.llm.token_files import (
    TokenFile,
    list_token_files,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    edge_case_rows,
    make_documents_df,
    unpack_token_ids,
    generate_text,
)

WIDTH = 64
ROWS = [
    *edge_case_rows(),
    *((2000 - 7 * seed, generate_text(seed, seed % 90)) for seed in range(200)),
]


@pytest.fixture(scope="module")
def folder(spark, word_tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("token files") / "corpus"
    write_token_files(
        make_documents_df(spark, ROWS), str(path), word_tokenizer, 2, WIDTH
    )
    return path


def test_documents_round_trip_in_id_order(spark, folder, encode):
    results = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    expected = Counter((doc_id, *encode(text), 2) for doc_id, text in ROWS)
    assert (
        Counter((row.doc_id, *unpack_token_ids(row.token_ids)) for row in results)
        == expected
    )
    sorted_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in results] == [*sorted_ids, None, None]
    assert [row.start for row in results] == [
        0,
        *accumulate(row.n_tokens for row in results[:-1]),
    ]


def test_sequences_are_fixed_length_masked_and_zero_copy(spark, folder):
    entries = list_token_files(spark, str(folder)).orderBy("first_token").collect()
    assert len(entries) > 1
    token_stream = []
    for entry in entries:
        allocated_before = pa.total_allocated_bytes()
        token_file = TokenFile(entry.path)
        sequences = [token_file[i] for i in range(len(token_file))]
        assert pa.total_allocated_bytes() <= allocated_before
        assert len(sequences) == entry.sequences
        assert all(
            len(ids) == len(mask) == WIDTH and not ids.flags.owndata
            for ids, mask in sequences
        )
        assert all(mask.true_count == WIDTH for _, mask in sequences[:-1])
        token_stream += [
            token
            for ids, mask in sequences
            for token in ids[: mask.true_count].tolist()
        ]
    results = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert token_stream == [
        token for row in results for token in unpack_token_ids(row.token_ids)
    ]


def test_ignores_orphan_file_from_failed_task_attempt(spark, folder):
    shutil.copy(min(folder.glob("*.arrows")), folder / "tokens-000000-lost.arrows")
    assert read_token_files(spark, str(folder)).count() == len(ROWS)


def test_rejects_existing_output_directory(spark, folder, word_tokenizer):
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, ROWS), str(folder), word_tokenizer, 2
        )


def test_token_ids_wider_than_16_bits_round_trip(
    spark, word_tokenizer, encode, tmp_path
):
    path = str(tmp_path / "wide")
    write_token_files(
        make_documents_df(spark, [(1, "some words")]), path, word_tokenizer, 70_000, 3
    )
    (document,) = read_token_files(spark, path).collect()
    assert unpack_token_ids(document.token_ids) == [*encode("some words"), 70_000]


def test_empty_input_writes_no_token_files(spark, word_tokenizer, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path / "none"), word_tokenizer, 2
    )
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert not list(tmp_path.rglob("*.arrows"))
