"""Two-pass exact deduplication using a Bloom filter and only built-in Spark functions.

The first pass builds a filter of the hashes that may occur more than once. In the second, rows that
do not match the filter are unique and pass straight through; only duplicate candidates are shuffled.

Texts are duplicates if they are identical after removing spaces, tabs, line breaks and form feeds.
Null, empty and blank texts are therefore all duplicates of each other. Each group keeps the row
with the most code points, breaking ties by smallest ``doc_id`` with nulls last. Identical rows are
counted separately, and only one of them is kept. Empty input produces an empty result.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from skylull.llm.texts import sanitized_text
from skylull.session import get_shuffle_partitions
from skylull.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"
# A hash sets one bit in each of three lanes of a 64-bit word, so a membership test is one lookup.
LANES = 3
LANE_BITS = 21


@dataclass(frozen=True)
class BloomSettings:
    """Bloom filter sizing.

    A filter larger than ``max_broadcast_words`` is folded to that size by ORing words together,
    which increases the false positive rate.
    """

    bits_per_row: int = 32
    max_broadcast_words: int = 2**21


def mark_exact_duplicates(
    documents: DataFrame, settings: BloomSettings = BloomSettings()
) -> DataFrame:
    """Return one row per document with ``doc_id, keep_id, group_size, kept, text_sha256``."""
    hashed_df = materialize(
        documents.select(
            col("doc_id").cast("long"),
            _text_hash().alias("text_sha256"),
            _dedup_sort_key()
            .withField("row", monotonically_increasing_id())
            .alias("precedence"),
        )
    )
    unique_df, candidates_df = split_by_bloom_filter(hashed_df, settings)
    singletons_df = unique_df.withColumns(
        {"first": col("precedence"), "group_size": lit(1).cast("long")}
    )
    return singletons_df.unionByName(_with_duplicate_groups(candidates_df)).select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("first.row") == col("precedence.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, settings: BloomSettings = BloomSettings()
) -> DataFrame:
    """Return the deduplicated documents, preserving all columns."""
    hashed_df = documents.select(
        struct("*").alias("document"),
        _text_hash().alias("text_sha256"),
        _dedup_sort_key().alias("precedence"),
    )
    unique_df, candidates_df = split_by_bloom_filter(hashed_df, settings)
    canonical_doc = min_by("document", "precedence").alias("document")
    deduplicated_df = candidates_df.groupBy("text_sha256").agg(canonical_doc)
    return unique_df.select("document.*").union(deduplicated_df.select("document.*"))


def split_by_bloom_filter(
    df: DataFrame, settings: BloomSettings
) -> tuple[DataFrame, DataFrame]:
    """Split on ``text_sha256`` into known-unique rows and duplicate candidates, shuffling neither."""
    word_count = df.count() * settings.bits_per_row // 64 + 1
    word_index = pmod(xxhash64("text_sha256"), lit(word_count))
    indexed_df = df.withColumns(
        {"word": word_index, "bits": _bloom_bit_mask(col("text_sha256"))}
    )
    slot = col("word") % settings.max_broadcast_words
    words_by_slot = _find_repeated_bits(indexed_df).groupBy(slot.alias("slot"))
    bloom_df = materialize(words_by_slot.agg(bit_or("repeated").alias("repeated")))

    probed_df = indexed_df.withColumn("slot", slot).join(
        broadcast(bloom_df), "slot", "left"
    )
    missing_bits = col("bits").bitwiseAND(bitwise_not(coalesce("repeated", lit(0))))
    # Plain equality would make Spark add a null check that hashes each text three more times.
    is_candidate = missing_bits.eqNullSafe(0)
    return probed_df.where(~is_candidate).select(df.columns), probed_df.where(
        is_candidate
    ).select(df.columns)


def _bloom_bit_mask(text_hash: Column) -> Column:
    bit_positions = (
        pmod(F.hash(text_hash, lit(lane)), lit(LANE_BITS)) + lane * LANE_BITS
        for lane in range(LANES)
    )
    return sum(
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )


def _find_repeated_bits(indexed_df: DataFrame) -> DataFrame:
    """Return, for each filter word, a superset of the bits that were set more than once.

    Rows are partially aggregated into words before the shuffle. A bit set twice appears in the OR
    but not in the XOR. If the implied count falls short of the total number of bit writes, some bit
    was set at least three times, and every set bit in the word is treated as repeated.
    """
    set_bits = bit_or("bits")
    even_count_bits = set_bits.bitwiseXOR(bit_xor("bits"))
    counts_match = (
        bit_count(set_bits) + bit_count(even_count_bits) == count("*") * LANES
    )
    repeated_bits = (
        when(counts_match, even_count_bits).otherwise(set_bits).alias("repeated")
    )
    return (
        indexed_df.groupBy("word")
        .agg(repeated_bits)
        .where(bit_count("repeated") >= LANES)
    )


def _with_duplicate_groups(candidates_df: DataFrame) -> DataFrame:
    """Add each hash's group size and minimum sort key, salting to avoid skew from large groups."""
    num_salts = get_shuffle_partitions(candidates_df.sparkSession)
    salted_df = candidates_df.withColumn(
        "salt", pmod(F.hash("precedence.row"), lit(num_salts))
    )
    hash_window = Window.partitionBy("text_sha256")
    group_stats_df = salted_df.groupBy("text_sha256", "salt").agg(
        F.min(F.min("precedence")).over(hash_window).alias("first"),
        F.sum(count("*")).over(hash_window).alias("group_size"),
    )
    return salted_df.join(group_stats_df, ["text_sha256", "salt"]).drop("salt")


def _text_hash() -> Column:
    stripped = reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, sanitized_text()
    )
    return sha2(stripped, 256)


def _dedup_sort_key() -> Column:
    """Build a sort key that ranks by longest text, then smallest ``doc_id`` with nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        (-length(sanitized_text())).alias("shortness"),
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
    )
