"""SentencePiece encoding over deduplicated chunks, and decoding.

A *chunk* is a run of word boundary markers plus the following word. If no piece has a marker after
another character, no piece can span chunks, so a chunk's token ids are independent of context:

1. Texts are batched into blocks. Each block is dictionary-encoded as its distinct chunks and a
   *layout*, which represents every text as indices into those chunks.
2. The chunks are hash-partitioned. Each partition is one shard (the ``share`` column) of the
   corpus's chunk table, and segments each distinct chunk once, however many blocks contain it.
3. The ids are joined back to their block's layout, which is not shuffled, and gathered by index.

Deduplicating chunks per block limits skew: even the most frequent word is sent only once per block.
Rows hold compressed arrays rather than single words, so the shuffles are smaller than the input.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_list, struct
from sentencepiece import SentencePieceProcessor

from skylull.llm.ragged import (
    Ragged,
    concatenate_by_position,
    lengths_to_offsets,
    slice_by_budget,
)
from skylull.llm.texts import (
    TokenizedTexts,
    to_python_list,
    hash_strings,
    select_ids_and_texts,
    release_memory,
    slice_text_batches,
)
from skylull.llm.tokenization import (
    TOKEN_ID,
    SegmentCache,
    load_piece_model,
    broadcast_file,
    prepend_bos,
    append_eos,
)
from skylull.session import get_shuffle_partitions
from skylull.sources.scratch import materialize_bucketed

WORD_BOUNDARY_MARKER = "▁"
BLOCK_BYTES = 32 * 1024 * 1024
_LAYOUT_SHARD_ID = -1
_PART_SCHEMA = "block long, share int, doc_ids array<long>, packed binary"
_GATHER_BATCH_CHUNKS = 2**18
# Protobuf-encoded normaliser settings: no character map, no dummy prefix, whitespace preserved.
# Appending them to a model overrides its own settings, for text that is already normalised.
_NO_NORMALISATION = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    *,
    with_bounds: bool = True,
    with_decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids``, identical to running SentencePiece on each full text.

    ``with_bounds`` adds the BOS and EOS ids. ``with_decoded`` adds a ``decoded`` column equivalent
    to ``decode_token_ids``, without the memory overhead of a second Python worker.

    Null text is treated as empty. Every row is encoded, including those with null or duplicate ids,
    and empty input gives an empty result. Raises ValueError if the model's pieces span whitespace.
    """
    spark = documents.sparkSession
    model = broadcast_file(spark, model_path)
    _validate_piece_boundaries(load_piece_model(model.value))
    num_shards = get_shuffle_partitions(spark)
    split = partial(_split_into_blocks, model, num_shards, block_bytes)
    parts = materialize_bucketed(
        select_ids_and_texts(documents).mapInArrow(split, _PART_SCHEMA), "block"
    )
    chunks = parts.where(col("share") != _LAYOUT_SHARD_ID).repartitionById(
        num_shards, "share"
    )
    ids = chunks.mapInArrow(partial(_segment_shard, model), _PART_SCHEMA)
    ids_by_block = ids.groupBy("block").agg(
        collect_list(struct("share", "packed")).alias("answers")
    )
    blocks = parts.where(col("share") == _LAYOUT_SHARD_ID).join(
        ids_by_block.hint("merge"), "block", "left"
    )
    schema = "doc_id long, token_ids binary" + ", decoded string" * with_decoded
    return blocks.mapInArrow(
        partial(_gather_blocks, model, with_bounds, with_decoded), schema
    )


def decode_token_ids(
    spark: SparkSession, model_path: str, token_ids: Column | str
) -> Column:
    """Decode packed token ids with SentencePiece. Null decodes to an empty string."""
    model = broadcast_file(spark, model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = load_piece_model(model.value)
        return (
            _decode(processor, Ragged.from_binary(packed, TOKEN_ID))
            for packed in batches
        )

    return arrow_udf(decode, "string")(token_ids)


def _decode(processor: SentencePieceProcessor, ids: Ragged) -> pa.StringArray:
    texts = [processor.decode(row.astype(np.int32)) if len(row) else "" for row in ids]
    return pa.array(texts, pa.string())


def _validate_piece_boundaries(processor: SentencePieceProcessor) -> None:
    for piece in processor.id_to_piece(list(range(processor.vocab_size()))):
        if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) or " " in piece:
            raise ValueError(f"the piece {piece!r} reaches across white space")


def _split_into_chunks(
    processor: SentencePieceProcessor, texts: pa.Array
) -> TokenizedTexts:
    """Apply the model's normaliser and split into chunks, using spaces as word boundary markers."""
    normalised = [
        processor.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
        for text in to_python_list(texts)
    ]
    text_bytes = Ragged.from_binary(pa.array(normalised, pa.string()))
    is_space = text_bytes.values == ord(" ")
    is_chunk_start = np.zeros(len(is_space) + 1, bool)
    is_chunk_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_chunk_start[text_bytes.offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    chunks = Ragged(text_bytes.values, chunk_offsets).to_binary().dictionary_encode()
    positions = Ragged(
        chunks.indices.to_numpy(), chunk_offsets.searchsorted(text_bytes.offsets)
    )
    return TokenizedTexts(chunks.dictionary, positions)


def _split_into_blocks(
    model: Broadcast, shares: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = load_piece_model(model.value)
    block_id = TaskContext.get().partitionId() << 32
    doc_ids, slices, buffered_bytes = [], [], 0
    for batch in slice_text_batches(batches, block_bytes // 16):
        doc_ids += batch["doc_id"].to_pylist()
        slices.append(_split_into_chunks(processor, batch["text"]))
        buffered_bytes += batch.nbytes
        if buffered_bytes > block_bytes:
            yield _build_block_parts(block_id, doc_ids, slices, shares)
            block_id = block_id + 1
            doc_ids = []
            slices = []
            buffered_bytes = 0
    if slices:
        yield _build_block_parts(block_id, doc_ids, slices, shares)


def _build_block_parts(
    block: int, doc_ids: list, slices: list[TokenizedTexts], shares: int
) -> pa.RecordBatch:
    """Build a block's layout and hash-partition its distinct chunks into ``shares`` shards.

    The layout's first row holds each chunk's shard id, and each later row is one text. Chunks are
    numbered by descending frequency, so most indices are small and compress well.
    """
    merged = pa.concat_arrays([s.vocabulary for s in slices]).dictionary_encode()
    index_maps = Ragged(
        merged.indices.to_numpy(),
        lengths_to_offsets([len(s.vocabulary) for s in slices]),
    )
    counts = np.zeros(len(merged.dictionary), np.int64)
    for index_map, text_slice in zip(index_maps, slices):
        counts[index_map] += np.bincount(text_slice.positions.values)
    by_frequency = np.argsort(-counts, kind="stable")
    chunks = merged.dictionary.take(by_frequency)
    rank = by_frequency.argsort().astype(np.uint32)
    shard_ids = (hash_strings(chunks) % shares).astype(np.uint32)

    positions = (
        rank[index_map][s.positions.values] for index_map, s in zip(index_maps, slices)
    )
    lengths = np.concatenate([[len(shard_ids)], *(s.positions.lengths for s in slices)])
    parts = {
        _LAYOUT_SHARD_ID: Ragged(
            np.concatenate([shard_ids, *positions]), lengths_to_offsets(lengths)
        )
    }
    indices_by_shard = Ragged(
        shard_ids.argsort(kind="stable"), lengths_to_offsets(np.bincount(shard_ids))
    )
    for shard_id, chunk_indices in enumerate(indices_by_shard):
        if len(chunk_indices):
            parts[shard_id] = Ragged.from_binary(chunks.take(chunk_indices))
    return pa.record_batch(
        {
            "block": [block] * len(parts),
            "share": pa.array(list(parts), pa.int32()),
            "doc_ids": pa.array(
                [doc_ids] + [None] * (len(parts) - 1), pa.list_(pa.int64())
            ),
            "packed": [part.compress() for part in parts.values()],
        }
    )


def _segment_shard(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = load_piece_model(model.value + _NO_NORMALISATION)
    cache = SegmentCache()
    for batch in batches:
        payloads = Ragged.from_binary(batch["packed"])
        for rows in slice_by_budget(payloads.lengths, BLOCK_BYTES // 16):
            parts = [
                Ragged.decompress(packed, np.uint8).to_binary()
                for packed in payloads[rows]
            ]
            chunks = pa.concat_arrays(parts).dictionary_encode()
            ids = cache.ids_of(chunks.dictionary, processor.encode)
            positions = Ragged(
                chunks.indices.to_numpy(),
                lengths_to_offsets([len(part) for part in parts]),
            )
            encoded = [
                Ragged.from_binary(ids.take(idx), TOKEN_ID).compress()
                for idx in positions
            ]
            yield batch[rows].drop_columns("packed").append_column(
                "packed", pa.array(encoded)
            )


def _gather_blocks(
    model: Broadcast,
    with_bounds: bool,
    with_decoded: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    processor = load_piece_model(model.value)
    blocks = chain.from_iterable(batch.to_pylist() for batch in batches)
    for doc_ids, ids in chain.from_iterable(map(_gather_block, blocks)):
        if with_bounds:
            ids = append_eos(prepend_bos(ids, processor.bos_id()), processor.eos_id())
        encoded = pa.record_batch({"doc_id": doc_ids, "token_ids": ids.to_binary()})
        yield (
            encoded.append_column("decoded", _decode(processor, ids))
            if with_decoded
            else encoded
        )


def _gather_block(block: dict) -> Iterator[tuple[pa.Array, Ragged]]:
    release_memory()
    parts = sorted(block["answers"] or [], key=lambda part: part["share"])
    layout = Ragged.decompress(block["packed"], np.uint32)
    shard_ids = layout[0:1].values
    positions = layout[1 : len(layout)]
    ids_by_shard = [
        Ragged.decompress(part["packed"], TOKEN_ID).to_binary() for part in parts
    ]
    ids_by_chunk = pa.chunked_array(ids_by_shard, pa.binary()).combine_chunks()
    ids_by_chunk = ids_by_chunk.take(shard_ids.argsort(kind="stable").argsort())
    doc_ids = pa.array(block["doc_ids"], pa.int64())
    for rows in slice_by_budget(positions.lengths + 1, _GATHER_BATCH_CHUNKS):
        packed = concatenate_by_position(ids_by_chunk, positions[rows])
        yield doc_ids[rows], Ragged.from_binary(packed, TOKEN_ID)
