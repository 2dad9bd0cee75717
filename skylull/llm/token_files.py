"""Read and write token ids as Arrow stream files that training jobs can memory-map.

Token ids are concatenated in ascending ``doc_id`` order, with one file per non-empty partition.
Each row of a file is one fixed-length sequence:

    input_ids       fixed-size list of uint16, or of uint32 for a large vocabulary
    attention_mask  fixed-size list of booleans; false only for padding at the end of a file
    documents       ``doc_id``, ``offset`` and ``n_tokens`` of each document that begins in the row

Each task attempt writes to a unique file name, and Spark commits a manifest of successful attempts.
Readers load only the files in the manifest, so failed or retried tasks never drop or duplicate rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, xxhash64

from skylull.llm.ragged import Ragged, lengths_to_offsets, slice_by_budget
from skylull.llm.texts import select_ids_and_texts, slice_text_batches
from skylull.llm.tokenization import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID,
    DocumentEncoder,
    broadcast_file,
)
from skylull.session import get_shuffle_partitions
from skylull.sources.storage import Storage
from skylull.sources.task_files import resolve_filesystem

MANIFEST = "manifest"
MANIFEST_SCHEMA = "part int, file string, sequences long, tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
_READ_TOKENS = 2**20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
) -> None:
    """Encode each text, append ``end_id``, and write the ids to ``folder``, which must not exist.

    Null or empty text encodes to just ``end_id``. Rows with a null ``doc_id`` sort last. Rows with
    duplicate ids are all written, ordered by text hash. Empty input produces no token files.
    """
    spark = documents.sparkSession
    storage = Storage(spark)
    storage.refuse_existing(folder)
    storage.make_folder(folder)
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_documents = (
        select_ids_and_texts(documents)
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    definition = broadcast_file(spark, tokenizer_path)
    write = partial(
        _write_part, storage.qualified(folder), definition, end_id, sequence_length
    )
    sorted_documents.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/{MANIFEST}"
    )


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``path``, ``sequences``, ``tokens`` and global ``first_token`` offset."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")
    return manifest.select(
        concat(lit(f"{Storage(spark).qualified(folder)}/"), "file").alias("path"),
        "sequences",
        "tokens",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias(
            "first_token"
        ),
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids`` for each document, ignoring padding."""
    files = list_token_files(spark, folder).repartition(get_shuffle_partitions(spark))
    return files.mapInArrow(_read_parts, DOCUMENT_SCHEMA)


class TokenFile:
    """Random-access token file reader. Local files are memory-mapped, and their rows are views."""

    def __init__(self, path: str) -> None:
        fs, fs_path = resolve_filesystem(path, mapped=True)
        with fs.open_input_file(fs_path) as source:
            self.table = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and attention mask."""
        ids = self.table["input_ids"][row]
        mask = self.table["attention_mask"][row]
        return ids.values.to_numpy(zero_copy_only=True), mask.values

    def documents(self) -> pa.StructArray:
        return self.table["documents"].combine_chunks().flatten()

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token ids in the range ``[start, stop)``, which may span sequences."""
        column = self.table["input_ids"]
        width = column.type.list_size
        rows = column[start // width : -(-stop // width)].combine_chunks()
        return rows.flatten().to_numpy()[start % width :][: stop - start]


class _SequenceBatcher:
    """Batches encoded documents into fixed-length sequences, buffering any incomplete sequence."""

    def __init__(self, width: int, max_token_id: int) -> None:
        self._width = width
        self._ids = np.empty(0, np.uint16 if max_token_id < 2**16 else np.uint32)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = self._lengths = np.empty(0, np.int64)
        self.tokens = 0
        self.schema = self._take(0).schema

    def add(self, doc_ids: pa.Array, ids: Ragged) -> pa.RecordBatch:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.append(self._starts, len(self._ids) + ids.offsets[:-1])
        self._lengths = np.append(self._lengths, ids.lengths)
        self._ids = np.append(self._ids, ids.values.astype(self._ids.dtype))
        self.tokens += len(ids.values)
        return self._take(len(self._ids) // self._width)

    def finish(self) -> pa.RecordBatch:
        return self._take(-(-len(self._ids) // self._width))

    def _take(self, num_rows: int) -> pa.RecordBatch:
        num_tokens = num_rows * self._width
        ids, self._ids = self._ids[:num_tokens], self._ids[num_tokens:]
        padding = (0, num_tokens - len(ids))
        offsets = np.searchsorted(
            self._starts, np.arange(num_rows + 1) * self._width
        ).astype(np.int32)
        num_docs = offsets[-1]
        documents = pa.StructArray.from_arrays(
            [
                self._doc_ids[:num_docs],
                self._starts[:num_docs] % self._width,
                self._lengths[:num_docs],
            ],
            ["doc_id", "offset", "n_tokens"],
        )
        self._doc_ids, self._lengths = (
            self._doc_ids[num_docs:],
            self._lengths[num_docs:],
        )
        self._starts = self._starts[num_docs:] - num_tokens
        to_sequences = partial(pa.FixedSizeListArray.from_arrays, list_size=self._width)
        return pa.record_batch(
            {
                "input_ids": to_sequences(np.pad(ids, padding)),
                "attention_mask": to_sequences(
                    np.pad(np.ones(len(ids), bool), padding)
                ),
                "documents": pa.ListArray.from_arrays(offsets, documents),
            }
        )


def _write_part(
    folder: str,
    definition: Broadcast,
    end_id: int,
    width: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches, ENCODING_SLICE_BYTES)
    if (first_batch := next(slices, None)) is None:
        return
    encoder = DocumentEncoder(definition.value, end_id)
    batcher = _SequenceBatcher(width, encoder.largest_id)
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid4().hex}.arrows"
    fs, fs_path = resolve_filesystem(f"{folder}/{file_name}")
    with fs.open_output_stream(fs_path) as sink, pa.ipc.new_stream(
        sink, batcher.schema
    ) as writer:
        for batch in chain([first_batch], slices):
            writer.write_batch(
                batcher.add(batch["doc_id"], encoder.encode(batch["text"]))
            )
        writer.write_batch(batcher.finish())
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "file": [file_name],
            "sequences": [-(-batcher.tokens // width)],
            "tokens": [batcher.tokens],
        }
    )


def _read_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        file = TokenFile(entry["path"])
        documents = file.documents()
        lengths = documents.field("n_tokens").to_numpy()
        offsets = lengths_to_offsets(lengths)
        for rows in slice_by_budget(lengths, _READ_TOKENS):
            ids = file.tokens(offsets[rows.start], offsets[rows.stop]).astype(TOKEN_ID)
            yield pa.record_batch(
                {
                    "doc_id": documents.field("doc_id")[rows],
                    "start": entry["first_token"] + offsets[rows],
                    "n_tokens": lengths[rows],
                    "token_ids": Ragged(
                        ids, lengths_to_offsets(lengths[rows])
                    ).to_binary(),
                }
            )
