"""Compute and materialise exact word counts for a corpus, after ASCII lowercasing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2, octet_length

from skylull.llm.texts import split_words, slice_text_batches, sanitized_text
from skylull.sources.scratch import materialize_with_metrics

LONGEST_COMMON_WORD_BYTES = 64
_MAX_BUFFER_BYTES = 24 * 1024 * 1024


@dataclass(frozen=True)
class WordCounts:
    """Corpus word statistics. ``table`` has one row per ``word``, with its count in ``uses``."""

    table: DataFrame
    documents: int
    words: int
    distinct_words: int

    def commonest(self, max_words: int) -> pa.Table:
        """Return up to ``max_words`` of the most frequent short words, small enough to broadcast.

        The frequency cutoff comes from a histogram of log counts, which avoids a global sort.
        """
        short_words = self.table.where(
            octet_length("word") <= LONGEST_COMMON_WORD_BYTES
        )
        bucket = floor(4 * log2("uses"))
        histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
        running_totals = accumulate(size for _, size in histogram)
        top_buckets = [
            row[0]
            for row, total in zip(histogram, running_totals)
            if total <= max_words
        ]
        return short_words.where(bucket.isin(top_buckets)).toArrow().combine_chunks()


def count_words(documents: DataFrame) -> WordCounts:
    """Count word occurrences. Null and empty texts count as documents with no words."""
    texts = documents.select(sanitized_text().alias("text"))
    partial_counts = texts.mapInArrow(_count, "word string, uses long")
    table, total_words, distinct_words = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")),
        F.sum("uses"),
        count("*"),
    )
    return WordCounts(table, documents.count(), total_words or 0, distinct_words)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within a task, flushing when the buffer exceeds its size limit."""
    buffer: list[pa.RecordBatch] = []
    for batch in slice_text_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        counts = np.bincount(words.positions.values, minlength=len(words.vocabulary))
        buffer.append(pa.record_batch({"word": words.vocabulary, "uses": counts}))
        if sum(part.nbytes for part in buffer) > _MAX_BUFFER_BYTES:
            yield _merge_counts(buffer)
            buffer = []
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(partial_counts)
    words = combined["word"].dictionary_encode()
    counts = np.zeros(len(words.dictionary), np.int64)
    np.add.at(counts, words.indices.to_numpy(), combined["uses"].to_numpy())
    return pa.record_batch({"word": words.dictionary, "uses": counts})
