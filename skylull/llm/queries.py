"""Queries that run each operator on a full table with production settings.

Every query takes a session and a folder containing ``documents.parquet``, ``labels.parquet`` and
``embeddings.parquet``. Tokenizer files are loaded from TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from skylull.llm.exact_dedup import mark_exact_duplicates
from skylull.llm.language_id import fit_language_model, predict_language_mixture
from skylull.llm.license_scan import scan_licenses
from skylull.llm.lm_scoring import score_documents, train_corpus_model
from skylull.llm.multi_index import estimate_rerank_budget, build_index, search
from skylull.llm.near_dedup import SimilaritySettings, mark_near_duplicates
from skylull.llm.packing import split_into_pieces, pack_best_fit
from skylull.llm.quality import MIN_SCORE, fit_quality_model, quality_score
from skylull.llm.sentence_pieces import encode_pieces
from skylull.llm.token_files import read_token_files, write_token_files
from skylull.llm.tokenization import TOKEN_ID, get_tokenizer_path
from skylull.sources.scratch import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
FILE_END_ID = 2
NEIGHBOURS = 5
# Spark sizes Arrow batches by row count, so large documents could exhaust a small executor.
BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", "12m")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spark.conf.set(*BATCH_LIMIT)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold_index: int, num_folds: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute attention and unigram log-probabilities per document, with a 20% holdout."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(1, 5)
    model = train_corpus_model(
        documents.where(~held_out), get_tokenizer_path(PIECE_MODEL)
    )
    scores = score_documents(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and their decoded text."""
    documents = read_table(spark, folder, "documents")
    return encode_pieces(
        documents, get_tokenizer_path(PIECE_MODEL), with_decoded=True
    ).select(
        "doc_id",
        (length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each ``vec_id`` divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.where(col("vec_id") % 50 == 0)
    return search(index, queries, NEIGHBOURS, estimate_rerank_budget(index, NEIGHBOURS))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences in each document, if any."""
    return scan_licenses(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of labels."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality_model(
        documents, read_table(spark, folder, "labels").where(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and language count, with a 25% holdout."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    mixture = predict_language_mixture(fit_language_model(documents.where(~held_out)))
    return documents.select("doc_id", mixture.alias("mixture")).select(
        "doc_id",
        held_out.alias("held_out"),
        "mixture.lang_pred",
        "mixture.score",
        size("mixture.shares").alias("n_languages"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return mark_exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates linked by at least 80% Jaccard similarity of four-word shingles."""
    return mark_near_duplicates(
        read_table(spark, folder, "documents"), SimilaritySettings(shingle_words=4)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's placement."""
    documents = read_table(spark, folder, "documents")
    pieces = split_into_pieces(
        documents, get_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID
    )
    return pack_best_fit(_with_checksum(pieces))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as Arrow token files, read them back, and summarise each document."""
    output_path = scratch_path(spark, "tokens")
    documents = read_table(spark, folder, "documents")
    write_token_files(
        documents, output_path, get_tokenizer_path(WORD_TOKENIZER), FILE_END_ID
    )
    return _with_checksum(read_token_files(spark, output_path))


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
