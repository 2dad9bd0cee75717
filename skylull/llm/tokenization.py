"""Apply pretrained tokenizers in Spark tasks. Tokenizers are loaded from files, never trained."""

import os
import re
from collections.abc import Callable, Sequence
from functools import cache
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skylull.llm.ragged import Ragged, concatenate_by_position, slice_by_budget
from skylull.llm.texts import to_python_list, split_words, text_sizes

TOKEN_ID = np.dtype("<u4")
ENCODING_SLICE_BYTES = 4 * 1024 * 1024
MAX_TABLE_BYTES = 48 * 1024 * 1024
_MAX_BYTES_PER_CALL = 128 * 1024
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(punctuation)}]*)")
_PROBE_TEXT = " It's a\ttest:  42 words,\r\nor\vso\fof them. "

Segmenter = Callable[[list[str]], Sequence[Sequence[int]]]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a file's bytes so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def load_piece_model(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model, num_threads=1)


def unpack_ids(token_ids: Column | str) -> Column:
    """Unpack binary token ids into an integer array. Null becomes an empty array."""

    def unpack(packed: pa.Array) -> pa.Array:
        return Ragged.from_binary(packed, "<i4").to_lists()

    return arrow_udf(unpack, "array<int>")(token_ids)


def segment_strings(segment: Segmenter, strings: pa.Array) -> pa.BinaryArray:
    """Encode each string as packed token ids, in small batches to limit Python memory use."""
    parts = [
        Ragged.from_rows(segment(to_python_list(strings[rows])), TOKEN_ID).to_binary()
        for rows in slice_by_budget(text_sizes(strings), _MAX_BYTES_PER_CALL)
    ]
    return pa.chunked_array(parts, pa.binary()).combine_chunks()


class SegmentCache:
    """Per-task cache of token ids by word, to avoid segmenting the same word repeatedly.

    The cache is cleared when it exceeds ``max_bytes``, which affects performance but not results.
    """

    def __init__(self, max_bytes: int = MAX_TABLE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._clear()

    def ids_of(self, distinct_words: pa.Array, segment: Segmenter) -> pa.BinaryArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        words = distinct_words.cast(pa.string())
        indices = (
            pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy().copy()
        )
        is_miss = indices < 0
        new_words = words.filter(is_miss)
        indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, segment_strings(segment, new_words)])
        return self._ids.take(indices)

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())


class DocumentEncoder:
    """Encodes texts with a ``tokenizers`` definition, adding only an EOS id to each.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently of
    context, so only distinct words are encoded. Normalisation dominates the library's run time, so
    it is precomputed for words of Latin letters with optional trailing punctuation, which go
    directly to the model. If a probe shows that this fast path is unsafe, full texts are encoded.
    """

    def __init__(self, definition: bytes, end_id: int) -> None:
        # Spark allocates one core per task, so the library must not start a thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._spellings = {
            ord(char): self._as_normalised(char) for char in _LETTERS + punctuation
        }
        self._table = SegmentCache() if self._words_stand_alone() else None

    @property
    def largest_id(self) -> int:
        return max(self._end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Ragged:
        if self._table is None:
            packed = segment_strings(self._segment_texts, texts)
        else:
            words = split_words(texts)
            ids_by_word = self._table.ids_of(words.vocabulary, self._segment_words)
            packed = concatenate_by_position(ids_by_word, words.positions)
        return append_eos(Ragged.from_binary(packed, TOKEN_ID), self._end_id)

    def _segment_texts(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _segment_words(self, words: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spellings

        def encode_span(span: str) -> list[int]:
            return [token.id for token in tokenize(span.translate(translation_table))]

        encode_suffix = cache(encode_span)
        return [
            (
                encode_span(match[1]) + encode_suffix(match[2])
                if match
                else self._segment_texts([word])[0]
            )
            for word, match in zip(words, map(_PLAIN_WORD.fullmatch, words))
        ]

    def _as_normalised(self, char: str) -> str:
        normaliser = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = normaliser.normalize_str(char) if normaliser else char
        return (
            "".join(part for part, _ in splitter.pre_tokenize_str(text))
            if splitter
            else text
        )

    def _words_stand_alone(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, _LETTERS + punctuation, *added_tokens])
        fast_path_ids = list(chain.from_iterable(self._segment_words(probe.split())))
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        return has_word_suffix and self._segment_texts([probe]) == [fast_path_ids]


def prepend_bos(ids: Ragged, begin_id: int) -> Ragged:
    return _insert_token(ids, ids.offsets[:-1], begin_id)


def append_eos(ids: Ragged, end_id: int) -> Ragged:
    return _insert_token(ids, ids.offsets[1:], end_id)


def _insert_token(ids: Ragged, indices: np.ndarray, token: int) -> Ragged:
    return Ragged(
        np.insert(ids.values, indices, token), ids.offsets + np.arange(len(ids.offsets))
    )
