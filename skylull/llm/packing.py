"""Best-fit packing of documents into training sequences of a fixed capacity.

Only documents longer than the capacity are split. Pieces are packed longest first, each into the
open sequence with the least free space that still fits it, found using a segment tree.

Pieces of equal length are interchangeable, so the packing plan depends only on the length
histogram, whose size is bounded by the capacity rather than the corpus. Spark ranks the pieces
within each length and joins them to the plan. The result is equivalent to a single
best-fit-decreasing pass over the whole corpus, regardless of partitioning.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from skylull.llm.ragged import Ragged, ranges
from skylull.llm.texts import select_ids_and_texts, slice_text_batches
from skylull.llm.tokenization import (
    ENCODING_SLICE_BYTES,
    DocumentEncoder,
    broadcast_file,
)
from skylull.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    A null or empty text yields one piece containing only ``end_id``. Every row is encoded, even if
    its ``doc_id`` is null or duplicated. ``start`` is the piece's token offset in the document.
    """
    definition = broadcast_file(documents.sparkSession, tokenizer_path)
    encode_and_split = partial(_encode_and_split_batches, definition, end_id, capacity)
    return select_ids_and_texts(documents).mapInArrow(encode_and_split, PIECE_SCHEMA)


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are placed in
    arbitrary order. Existing ``sequence_id`` and ``offset`` columns are overwritten, and all others
    are preserved. Empty input gives an empty result. Raises ``ValueError`` if a length is null or
    not between 1 and ``capacity``.
    """
    materialized = materialize(
        pieces.select(
            struct("*").alias("piece"),
            col("length").cast("long"),
            spark_partition_id().alias("part"),
        )
    )
    counts = materialized.groupBy("length", "part").count()
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(counts.groupBy(valid_length).sum("count").collect())
    if None in histogram:
        raise ValueError(f"every length must lie between 1 and {capacity}")
    placements = np.array(plan_best_fit(histogram, capacity), np.int64)
    columns = placements.reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), Placement._fields)
    )

    position = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("piece_length"))
        & (position >= 0)
        & (position < col("pieces"))
    )
    sequence_id = col("first_sequence") + call_function(
        "div", position, col("per_sequence")
    )
    offset = col("first_offset") + position % col("per_sequence") * col("length")
    packed_piece = (
        col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    ranked = _rank_within_length(materialized, counts)
    return (
        ranked.join(broadcast(plan), join_condition)
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


class Placement(NamedTuple):
    """Consecutive pieces of equal length, distributed evenly across consecutive sequences."""

    piece_length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of open sequences, indexed by their free space in a segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._runs[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range with the least free space that fits ``length``, in logarithmic time."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a best-fit-decreasing packing plan from a histogram of piece lengths.

    A sequence remains the best fit until no more pieces of that length fit, so a whole range of
    equally full sequences is handled in one step. Each length adds at most two ranges, and a range
    gets one placement per length it contains, so the plan size is bounded by the capacity alone.
    """
    plan = []
    next_id = 0
    open_sequences = OpenSequences(capacity)
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit = open_sequences.take_tightest(length)
            free_space, sequences = best_fit or (
                capacity,
                range(next_id, next_id + remaining),
            )
            per_sequence = min(free_space // length, remaining)
            used = sequences[: remaining // per_sequence]
            plan.append(
                Placement(
                    length,
                    rank,
                    per_sequence * len(used),
                    used[0],
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += per_sequence * len(used)
            open_sequences.add(free_space - per_sequence * length, used)
            if best_fit:
                open_sequences.add(free_space, sequences[len(used) :])
            else:
                next_id += len(used)
    return plan


def _rank_within_length(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a 0-based ``rank`` within each length. No window spans more than one input partition."""
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    offsets = counts.select(
        "length", "part", (running_total - col("count")).alias("before")
    )
    local_rank = row_number().over(Window.partitionBy("length", "part").orderBy("part"))
    rank = col("before") + local_rank - 1
    return pieces.join(offsets, ["length", "part"]).withColumn("rank", rank)


def _encode_and_split_batches(
    definition: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = DocumentEncoder(definition.value, end_id)
    for batch in slice_text_batches(batches, ENCODING_SLICE_BYTES):
        tokens = encoder.encode(batch["text"])
        piece_counts = -(-tokens.lengths // capacity)
        doc_indices = np.repeat(np.arange(len(tokens)), piece_counts)
        piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
        starts = piece_indices * capacity
        pieces = Ragged(
            tokens.values,
            np.append(tokens.offsets[doc_indices] + starts, len(tokens.values)),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": pieces.lengths,
                "token_ids": pieces.to_binary(),
            }
        )
