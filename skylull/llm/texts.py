"""Helpers to sanitise and batch text for Python tasks and split it into words and shingles."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from xxhash import xxh3_64_intdigest

from skylull.llm.ragged import Ragged, lengths_to_offsets, ranges, slice_by_budget

# Bytes of text a task processes at a time, to bound its memory. Individual texts are never split.
SLICE_BYTES = 2 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 16
# The odd 64-bit multiplier used in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: a vocabulary of distinct words and each text's indices into it."""

    vocabulary: pa.StringArray
    positions: Ragged


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_ids_and_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES


def release_memory() -> None:
    """Release unused memory that Arrow's pool would otherwise retain for the worker's lifetime."""
    pa.default_memory_pool().release_unused()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the number of ``text`` bytes in each."""
    for batch in batches:
        for rows in slice_by_budget(text_sizes(batch["text"]), max_bytes):
            yield batch[rows]
            release_memory()


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to size-limited slices of the sanitised text, as an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_by_budget(text_sizes(texts), max_bytes)
        return pa.concat_arrays([function(texts[rows]) for rows in slices])

    return arrow_udf(apply, result_type)(sanitized_text())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return dictionary_encode_parts(pc.ascii_split_whitespace(texts))


def dictionary_encode_parts(parts: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode pre-split texts, dropping empty strings."""
    strings = parts.flatten()
    is_nonempty = pc.binary_length(strings).to_numpy() > 0
    offsets = parts.offsets.to_numpy().astype(np.int64)
    if not is_nonempty.all():
        strings = strings.filter(is_nonempty)
        offsets = lengths_to_offsets(is_nonempty)[offsets]
    encoded = strings.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)
    )


def to_python_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = to_python_list(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine same-shaped arrays element-wise into order-sensitive 64-bit hashes."""
    hashes = np.zeros(arrays[0].shape, np.uint64)
    for array in arrays:
        hashes ^= array
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def build_shingle_sets(words: TokenizedTexts, width: int) -> Ragged:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A shorter text produces one shingle of all its words, and a text with no words produces none.
    """
    positions = words.positions
    lengths = positions.lengths
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    offsets = lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(offsets[-1] + width, np.uint64)
    word_hashes[ranges(offsets[:-1], lengths)] = hash_strings(words.vocabulary)[
        positions.values
    ]
    hashes = combine_hashes(
        [word_hashes[shift : shift + offsets[-1]] for shift in range(width)]
    )
    counts = np.maximum(padded_lengths - width + 1, 0)
    return Ragged(
        hashes[ranges(offsets[:-1], counts)], lengths_to_offsets(counts)
    ).distinct()[0]
