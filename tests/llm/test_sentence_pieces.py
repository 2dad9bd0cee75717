import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from skylull.llm.queries import read_table
from skylull.llm.sentence_pieces import decode_token_ids, encode_pieces
from skylull.llm.tokenization import unpack_ids
from tests.llm.support import edge_case_rows, make_documents_df, get_physical_plan


def random_text_rows() -> list[tuple[int, str]]:
    fragments = [*"ab.\n\té漢🙂▁", " ", " ", "  ", " " * 17, "the", "ing", "<s>"]
    rng = random.Random(0)
    return [(500 + n, "".join(rng.choices(fragments, k=n % 30))) for n in range(600)]


def round_trips(spark, documents, model_path, **options) -> Counter:
    encoded_df = encode_pieces(documents, model_path, **options)
    decoded_col = decode_token_ids(spark, model_path, "token_ids")
    rows = encoded_df.select("doc_id", unpack_ids("token_ids"), decoded_col).collect()
    return Counter((doc_id, tuple(ids), text) for doc_id, ids, text in rows)


def library_round_trips(rows, model_path, add_bos_eos=True) -> Counter:
    tokenizer = SentencePieceProcessor(
        model_path, add_bos=add_bos_eos, add_eos=add_bos_eos
    )
    encoded = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    return Counter(
        (doc_id, tuple(ids), tokenizer.decode(ids) or "") for doc_id, ids in encoded
    )


@pytest.mark.parametrize(("with_bounds", "block_bytes"), [(True, 2**25), (False, 300)])
def test_edge_case_texts_match_sentencepiece(
    spark, piece_model, with_bounds, block_bytes
):
    rows = [*edge_case_rows(), *random_text_rows()]
    options = {"with_bounds": with_bounds, "block_bytes": block_bytes}
    actual = round_trips(spark, make_documents_df(spark, rows), piece_model, **options)
    assert actual == library_round_trips(rows, piece_model, with_bounds)


def test_sample_corpus_matches_sentencepiece_and_round_trips(
    spark, piece_model, corpus
):
    documents = read_table(spark, corpus, "documents")
    rows = documents.select("doc_id", "text").collect()
    actual = round_trips(spark, documents, piece_model)
    assert actual == library_round_trips(rows, piece_model)
    assert {(doc_id, text) for doc_id, _, text in actual} == set(map(tuple, rows))


def test_only_chunks_and_their_ids_are_shuffled(spark, piece_model):
    plan = get_physical_plan(
        encode_pieces(make_documents_df(spark, random_text_rows()), piece_model)
    )
    assert plan.count("Exchange") == 2 and "Bucketed: true" in plan


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_chunks_matches_sentencepiece(spark, piece_model, rows):
    actual = round_trips(spark, make_documents_df(spark, rows), piece_model)
    assert actual == library_round_trips(rows, piece_model)


def test_rejects_model_with_pieces_spanning_words(spark, piece_model, tmp_path):
    # Append a synthetic piece to the model as a serialized protobuf entry.
    piece = "of▁the".encode()
    entry = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "spanning.model").write_bytes(Path(piece_model).read_bytes() + entry)
    with pytest.raises(ValueError, match="reaches across white space"):
        encode_pieces(make_documents_df(spark, []), str(tmp_path / "spanning.model"))
