"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is written to Parquet and read back, so no stage is recomputed and losing an executor only
reruns that executor's tasks. Every stage except the last preserves its input columns.

See each operator's module for how it handles nulls, empty or very long texts, duplicate rows and
empty tables. Texts that contain no letters are dropped by the language stage at the latest.
"""

from pyspark.sql import DataFrame, SparkSession

from skylull.llm.exact_dedup import drop_exact_duplicates
from skylull.llm.language_id import drop_other_languages, fit_language_model
from skylull.llm.near_dedup import drop_near_duplicates
from skylull.llm.packing import split_into_pieces, pack_best_fit
from skylull.llm.quality import drop_low_quality, fit_quality_model
from skylull.llm.queries import PACKING_END_ID, WORD_TOKENIZER, read_table
from skylull.llm.tokenization import get_tokenizer_path
from skylull.sources.scratch import Workspace, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least half in one language learned from the ``lang`` labels."""
    return drop_other_languages(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingle sets)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 2,048-token sequences, returning one row per chunk with its token IDs and position."""
    return pack_best_fit(
        split_into_pieces(docs, get_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, deleting intermediate results once consumed."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            stage_input, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.discard(stage_input)
        return materialize(last_stage(spark, docs, sf_dir))
