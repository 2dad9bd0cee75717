"""Document quality classification using an additive model over whole-text statistics.

The model is fitted on a bounded sample of labelled documents and scores all documents without a
shuffle. Scores depend only on the text, so identical texts get identical scores. Null text is
treated as empty. Every row is scored regardless of ``doc_id``; empty input gives an empty result.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col

from skylull.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from skylull.llm.ragged import Ragged
from skylull.llm.sampling import sample_by_id
from skylull.llm.texts import (
    select_ids_and_texts,
    dictionary_encode_parts,
    map_texts,
    build_shingle_sets,
    split_words,
)

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.5

# Each class defines one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "word_bytes",
    "short_words",
    "words_without_letters",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
    "log_words_per_line",
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a model of ``labels.quality`` (0 or 1) on at most ``max_rows`` hash-sampled documents.

    Null labels and null ids are ignored, multiple labels for an id are averaged, and duplicate rows
    count once. If there are no labelled documents, every text scores 0.5 and is therefore kept.
    """
    mean_labels = (
        labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("quality").alias("label"))
    )
    sampled_labels = sample_by_id(mean_labels, "doc_id", mean_labels.count(), max_rows)
    sample = (
        select_ids_and_texts(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            map_texts(_extract_feature_lists, "array<double>").alias("features"),
        )
        .distinct()
        .orderBy("doc_id", "features")
        .limit(max_rows)
        .toArrow()
    )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_additive_model(features, sample["label"].to_numpy(), settings)


def quality_score(model: AdditiveModel) -> Column:
    """Return a column with the probability that each row's ``text`` has quality 1."""
    return map_texts(partial(_score_texts, model), "double")


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    return documents.where(quality_score(model) >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text and one column per name in ``FEATURES``; all zeros for empty text."""
    text_bytes = Ragged.from_binary(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in text_bytes], np.int32
    )
    words = split_words(pc.ascii_lower(texts))
    word_count = words.positions.lengths
    distinct_words, frequencies = words.positions.distinct()
    word_bytes = pc.binary_length(words.vocabulary).to_numpy()
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    trigram_count = np.maximum(word_count - 2, np.sign(word_count))
    lines = dictionary_encode_parts(pc.split_pattern(texts, "\n")).positions

    def mean_over_words(vocab_values: np.ndarray) -> np.ndarray:
        values = vocab_values.astype(np.int32)[words.positions.values]
        return _safe_ratio(words.positions.with_values(values).reduce(), word_count)

    features = {
        name: _safe_ratio(
            byte_counts[:, list(class_bytes)].sum(axis=1), text_bytes.lengths
        )
        for name, class_bytes in BYTE_CLASSES.items()
    }
    features.update(
        log_words=np.log1p(word_count),
        word_bytes=mean_over_words(word_bytes),
        short_words=mean_over_words(has_letter & (word_bytes <= 3)),
        words_without_letters=mean_over_words(~has_letter),
        repeated_words=_safe_ratio(word_count - distinct_words.lengths, word_count),
        commonest_word=_safe_ratio(
            distinct_words.with_values(frequencies - 1).reduce(np.maximum), word_count
        ),
        repeated_trigrams=_safe_ratio(
            trigram_count - build_shingle_sets(words, 3).lengths, trigram_count
        ),
        repeated_lines=_safe_ratio(
            lines.lengths - lines.distinct()[0].lengths, lines.lengths
        ),
        log_words_per_line=np.log1p(_safe_ratio(word_count, lines.lengths)),
    )
    return np.column_stack([features[name] for name in FEATURES])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = extract_text_features(texts)
    return Ragged(
        features.ravel(), np.arange(len(features) + 1) * len(FEATURES)
    ).to_lists()


def _score_texts(model: AdditiveModel, texts: pa.Array) -> pa.Array:
    return pa.array(model.probabilities(extract_text_features(texts)))
