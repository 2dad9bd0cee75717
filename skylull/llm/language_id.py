"""Language identification with support for mixed-language documents.

Each language is modelled as a distribution over the byte n-grams of words, fitted on all labelled
documents, which gives every word a likelihood per language. Expectation-maximisation (EM) then
estimates each document's language proportions. An additional language is selected only if it raises
the log-likelihood by more than a penalty that grows logarithmically with document length.

Predictions depend only on the text, so identical texts get identical results. Null texts and texts
without letters are labelled ``und`` with a score of 0, as are all texts if there was no labelled
training data. Ties go to the language that sorts first. Empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, map_entries

from skylull.llm.ragged import Ragged, lengths_to_offsets, ranges
from skylull.llm.texts import (
    SLICE_BYTES,
    map_texts,
    split_words,
    slice_text_batches,
    sanitized_text,
)

UNDETERMINED = "und"
RESULT_TYPE = "struct<lang_pred: string, score: double, shares: map<string, double>>"
LONGEST_NGRAM = 4
BUCKET_BITS = 17
MAX_LANGUAGES = 500
# Odd 32-bit multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of the n-gram hash buckets (0.5 MB per language)."""

    languages: tuple[str, ...]
    log_probabilities: Broadcast


@dataclass(frozen=True)
class MixtureSettings:
    """Settings for mixture selection and EM convergence.

    Each additional language must raise the log-likelihood by more than ``penalty`` times the log
    of the word count.
    """

    penalty: float = 2.0
    tolerance: float = 1e-3


def fit_language_model(documents: DataFrame, smoothing: float = 1e-3) -> LanguageModel:
    """Fit the model from the n-gram counts of all texts with a ``lang`` label.

    ``smoothing`` is the probability mass that each language reserves for unseen n-grams.
    To bound the model size, raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels.
    """
    language = col("lang").cast("string")
    labelled_df = documents.select(language, sanitized_text().alias("text"))
    if labelled_df.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    counts = (
        labelled_df.where(language != UNDETERMINED)
        .mapInArrow(_count_ngrams, "lang string, bucket int, uses long")
        .groupBy("lang", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = pc.unique(counts["lang"]).sort()
    frequencies = np.zeros((len(languages), 2**BUCKET_BITS), np.float32)
    lang_indices = pc.index_in(counts["lang"], languages).to_numpy()
    frequencies[lang_indices, counts["bucket"].to_numpy()] = counts["uses"].to_numpy()
    frequencies *= (1 - smoothing) / frequencies.sum(axis=1, keepdims=True)
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        np.log(frequencies + smoothing / 2**BUCKET_BITS)
    )
    return LanguageModel(tuple(languages.to_pylist()), broadcast_log_probs)


def predict_language_mixture(
    model: LanguageModel, settings: MixtureSettings = MixtureSettings()
) -> Column:
    """Return a struct column with the language prediction for each row's ``text``.

    ``shares`` maps the selected languages to their proportions, and ``lang_pred`` is the dominant
    language. ``score`` is its proportion, discounted for texts too short to classify confidently.
    """
    slice_bytes = SLICE_BYTES * 8 // max(len(model.languages), 8)
    return map_texts(
        partial(_identify_languages, model, settings), RESULT_TYPE, slice_bytes
    )


def drop_other_languages(
    documents: DataFrame,
    model: LanguageModel,
    allowed_languages: Iterable[str] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep documents in which a single allowed language has a share of at least ``min_share``.

    All of the model's languages are allowed by default. A model with no languages cannot classify
    anything, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return documents.where(sanitized_text().rlike(r"\p{L}"))
    allowed = list(model.languages if allowed_languages is None else allowed_languages)
    entries = map_entries(predict_language_mixture(model)["shares"])
    return documents.where(
        exists(
            entries,
            lambda entry: entry["key"].isin(allowed) & (entry["value"] >= min_share),
        )
    )


@dataclass(frozen=True)
class Evidence:
    """Counts and per-language likelihoods of the distinct words in each document of a batch.

    ``likelihoods`` has one row per language and one column per value of ``uses``. Documents must
    be non-empty.
    """

    uses: Ragged
    likelihoods: np.ndarray

    def of(self, doc_indices: np.ndarray) -> "Evidence":
        if len(doc_indices) == len(self.uses):
            return self
        lengths = self.uses.lengths[doc_indices]
        word_indices = ranges(self.uses.offsets[doc_indices], lengths)
        word_counts = Ragged(
            self.uses.values[word_indices], lengths_to_offsets(lengths)
        )
        return Evidence(word_counts, self.likelihoods.take(word_indices, axis=1))

    def log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        word_log_probs = np.log(self._joint(proportions).sum(axis=0), dtype=np.float64)
        return self.uses.with_values(self.uses.values * word_log_probs).reduce()

    def improve(self, proportions: np.ndarray) -> np.ndarray:
        """Run one EM step: compute per-word responsibilities and re-estimate the proportions."""
        joint = self._joint(proportions)
        joint *= self.uses.values / joint.sum(axis=0)
        expected_counts = np.add.reduceat(joint, self.uses.offsets[:-1], axis=1)
        return expected_counts / expected_counts.sum(axis=0)

    def _joint(self, proportions: np.ndarray) -> np.ndarray:
        return np.repeat(proportions, self.uses.lengths, axis=1) * self.likelihoods


def estimate_proportions(
    evidence: Evidence, initial_weights: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run EM on each document until convergence. A language initialised to 0 remains at 0."""
    proportions = (initial_weights / initial_weights.sum(axis=0)).astype(np.float32)
    active_docs = np.arange(len(evidence.uses))
    while len(active_docs):
        updated = evidence.improve(proportions[:, active_docs])
        unconverged = np.flatnonzero(
            abs(updated - proportions[:, active_docs]).max(axis=0) > tolerance
        )
        proportions[:, active_docs] = updated
        evidence = evidence.of(unconverged)
        active_docs = active_docs[unconverged]
    return proportions


def select_mixture(evidence: Evidence, settings: MixtureSettings) -> np.ndarray:
    """Return each document's proportions for the language set with the best penalised likelihood.

    Candidates are the top k languages of the full mixture, for k = 1, 2, ... The search stops
    early for a document once even the full mixture's likelihood could not offset the penalty for
    another language.
    """
    shape = len(evidence.likelihoods), len(evidence.uses)
    full_mixture = estimate_proportions(evidence, np.ones(shape), settings.tolerance)
    upper_bound = evidence.log_likelihood(full_mixture)
    rank = np.argsort(-full_mixture, axis=0, kind="stable").argsort(axis=0)
    penalty = settings.penalty * np.log1p(evidence.uses.reduce())

    best_mixture = (rank == 0).astype(np.float32)
    best_scores = evidence.log_likelihood(best_mixture)
    for num_extra in range(1, shape[0]):
        active_docs = np.flatnonzero(upper_bound - num_extra * penalty > best_scores)
        if not len(active_docs):
            break
        active_evidence = evidence.of(active_docs)
        initial_weights = (full_mixture * (rank <= num_extra))[:, active_docs]
        candidate = estimate_proportions(
            active_evidence, initial_weights, settings.tolerance
        )
        scores = (
            active_evidence.log_likelihood(candidate) - num_extra * penalty[active_docs]
        )
        improved = scores > best_scores[active_docs]
        best_mixture[:, active_docs[improved]], best_scores[active_docs[improved]] = (
            candidate[:, improved],
            scores[improved],
        )
    return best_mixture


def _identify_languages(
    model: LanguageModel, settings: MixtureSettings, texts: pa.Array
) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(model.languages)))
    predicted = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))

    vocabulary, positions = _extract_normalized_words(texts)
    valid_rows = np.flatnonzero(positions.lengths)
    if model.languages and len(valid_rows):
        word_ids, word_counts = positions.distinct()
        evidence = Evidence(
            Ragged(
                word_counts.astype(np.float32),
                lengths_to_offsets(word_ids.lengths[valid_rows]),
            ),
            _compute_word_likelihoods(vocabulary, model.log_probabilities.value).take(
                word_ids.values, axis=1
            ),
        )
        shares[valid_rows] = select_mixture(evidence, settings).T
        predicted[valid_rows] = shares[valid_rows].argmax(axis=1)
        scores[valid_rows] = shares[valid_rows].max(axis=1) * _compute_confidence(
            evidence, shares[valid_rows].T > 0
        )

    row_indices, lang_indices = np.nonzero(shares)
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(np.int32)
    shares_map = pa.MapArray.from_arrays(
        offsets, labels.take(lang_indices), shares[row_indices, lang_indices]
    )
    fields = {
        "lang_pred": labels.take(predicted),
        "score": scores.clip(0, 1),
        "shares": shares_map,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _compute_confidence(evidence: Evidence, is_selected: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the selected languages, assuming monolingual text."""
    word_log_probs = np.log(evidence.likelihoods) * evidence.uses.values
    doc_log_probs = np.add.reduceat(word_log_probs, evidence.uses.offsets[:-1], axis=1)
    odds = np.exp(doc_log_probs - doc_log_probs.max(axis=0))
    return (odds * is_selected).sum(axis=0) / odds.sum(axis=0)


def _extract_normalized_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the normalised vocabulary and each text's word indices into it.

    Words are lowercased, stripped of non-letters and padded with a space on each side. Words
    without letters are dropped from the texts.
    """
    words = split_words(texts)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", ""
    )
    vocabulary = Ragged.from_binary(
        pc.binary_join_element_wise("", letters.cast("utf8"), "", " ")
    )
    return vocabulary, words.positions.where(has_letter[words.positions.values])


def _hash_ngrams(vocabulary: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash bucket at every byte offset and a validity mask.

    An n-gram is valid if it does not cross a word boundary.
    """
    num_bytes = len(vocabulary.values)
    padded_bytes = np.pad(vocabulary.values, (0, LONGEST_NGRAM))
    bytes_left = np.repeat(vocabulary.offsets[1:], vocabulary.lengths) - np.arange(
        num_bytes
    )
    packed = np.zeros(num_bytes, np.uint32)
    for offset in range(LONGEST_NGRAM):
        packed = packed << 8 | padded_bytes[offset : offset + num_bytes]
        yield (packed * _HASH_MULTIPLIER >> 32 - BUCKET_BITS).astype(
            np.intp
        ), bytes_left > offset


def _compute_word_likelihoods(
    vocabulary: Ragged, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return each word's per-language likelihood, relative to its most likely language.

    N-grams of different lengths cover the same bytes, so their log-probabilities are averaged.
    A small epsilon keeps the result above 0.
    """
    byte_log_probs = np.zeros(
        (len(log_probabilities), len(vocabulary.values)), np.float32
    )
    for buckets, is_valid in _hash_ngrams(vocabulary):
        byte_log_probs += log_probabilities.take(buckets, axis=1) * is_valid
    word_log_probs = (
        np.add.reduceat(byte_log_probs, vocabulary.offsets[:-1], axis=1) / LONGEST_NGRAM
    )
    return np.exp(word_log_probs - word_log_probs.max(axis=0)) + np.float32(1e-6)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in slice_text_batches(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            vocabulary, positions = _extract_normalized_words(texts)
            word_counts = np.bincount(positions.values, minlength=len(vocabulary))
            weights = np.repeat(word_counts.astype(np.float64), vocabulary.lengths)
            bucket_counts = counts_by_language.setdefault(
                language, np.zeros(2**BUCKET_BITS)
            )
            for buckets, is_valid in _hash_ngrams(vocabulary):
                bucket_counts += np.bincount(
                    buckets, weights * is_valid, len(bucket_counts)
                )
    for language, bucket_counts in counts_by_language.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets.astype(np.int32),
                "uses": bucket_counts[nonzero_buckets].astype(np.int64),
            }
        )
