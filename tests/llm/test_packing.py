from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skylull.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_best_fit,
    plan_best_fit,
)
from tests.llm.support import (
    edge_case_rows,
    make_documents_df,
    unpack_token_ids,
    generate_text,
)

CAPACITY = 128


def reference_best_fit_loads(lengths, capacity) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def validated_bin_loads(placements) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.integers(1, 40))
def test_plan_matches_sequential_best_fit_decreasing(data, capacity):
    histogram = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 25)))
    placements = [
        (
            step.first_sequence + i // step.per_sequence,
            step.first_offset + i % step.per_sequence * step.piece_length,
            step.piece_length,
        )
        for step in plan_best_fit(histogram, capacity)
        for i in range(step.pieces)
    ]
    assert Counter(length for _, _, length in placements) == histogram
    expected = reference_best_fit_loads(Counter(histogram).elements(), capacity)
    assert validated_bin_loads(placements) == expected


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    plan = plan_best_fit(histogram, 2048)
    assert sum(step.pieces for step in plan) == sum(histogram.values())
    assert len(plan) < 20_000


def test_split_pack_and_assemble_preserve_all_tokens(spark, word_tokenizer, encode):
    rows = [
        *edge_case_rows(),
        *((1000 + seed, generate_text(seed, seed % 70)) for seed in range(300)),
    ]
    pieces_df = split_into_pieces(
        make_documents_df(spark, rows), word_tokenizer, 0, CAPACITY
    )
    packed_df = pack_best_fit(pieces_df, CAPACITY).cache()
    packed_rows = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode(text), 0]
        for piece_index, start in enumerate(range(0, len(ids), CAPACITY)):
            expected[doc_id, piece_index, start, *ids[start : start + CAPACITY]] += 1
    assert (
        Counter(
            (p.doc_id, p.piece, p.start, *unpack_token_ids(p.token_ids))
            for p in packed_rows
        )
        == expected
    )

    loads = validated_bin_loads(
        (p.sequence_id, p.offset, p.length) for p in packed_rows
    )
    assert loads == reference_best_fit_loads([p.length for p in packed_rows], CAPACITY)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_rows:
        sequence = sequences[piece.sequence_id]
        assert unpack_token_ids(sequence.token_ids)[piece.offset :][
            : piece.length
        ] == unpack_token_ids(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
    packed_df.unpersist()


def test_packing_preserves_extra_columns(spark):
    pieces_df = spark.createDataFrame([(3, "a", "b", "c"), (2, "d", "e", "f")]).toDF(
        "length", "part", "rank", "offset"
    )
    assert sorted(map(tuple, pack_best_fit(pieces_df, 5).collect())) == [
        (2, "d", "e", 3, 0),
        (3, "a", "b", 0, 0),
    ]


@pytest.mark.parametrize("length", [None, 0, 6])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 5"):
        pack_best_fit(spark.createDataFrame([(length,), (1,)], "length int"), 5)


def test_empty_input_returns_no_pieces(spark, word_tokenizer):
    assert (
        pack_best_fit(
            split_into_pieces(make_documents_df(spark, []), word_tokenizer, 0)
        ).count()
        == 0
    )
