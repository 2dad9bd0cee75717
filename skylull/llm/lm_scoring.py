"""Score documents with a self-attention language model trained on the same corpus.

A text's *tokens* are its ASCII-lowercased words followed by an end-of-sequence (EOS) token. The
network consumes them as SentencePiece subwords, and ``score`` is the log10 probability of the full
text. A smoothed unigram model over the same tokens provides the baseline ``base_score``.

Training uses every document. In each round, tasks train local copies of the weights on their own
partitions, and Spark averages the results. Neither training nor scoring shuffles document text.
The most frequent words are segmented once and broadcast, so tasks only segment the remaining words.

Null texts are treated as empty and contain only EOS. Every row is counted and scored, even if its
``doc_id`` is null or duplicated. Both models are uniform when trained on empty input.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import isqrt, log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from skylull.llm.attention import Network, NetworkConfig, Trainer, Windows
from skylull.llm.ragged import Ragged, concatenate_by_position
from skylull.llm.texts import (
    TokenizedTexts,
    select_ids_and_texts,
    split_words,
    slice_text_batches,
)
from skylull.llm.tokenization import (
    TOKEN_ID,
    load_piece_model,
    segment_strings,
    broadcast_file,
    append_eos,
)
from skylull.llm.word_counts import WordCounts, count_words
from skylull.session import get_shuffle_partitions
from skylull.sources.scratch import materialize

_SCORED_SCHEMA = (
    "doc_id long, n_tokens long, score double, "
    "common_known long, common_gain double, other_words array<string>"
)
_SCORING_WINDOWS = 256
_COMMON_WORDS = 2**19
# Larger slices have a lower proportion of distinct words to encode.
_SLICE_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for distributed training.

    Early rounds are short so that weights are averaged often while they are changing quickly.
    Each text is used for ``epochs`` passes, regardless of corpus size.
    """

    shape: NetworkConfig = NetworkConfig()
    classes: int = 32
    round_shares: tuple[int, ...] = (1, 4, 15)
    batch_windows: int = 256
    learning_rate: float = 0.03
    epochs: int = 1


@dataclass(frozen=True)
class SubwordVocabulary:
    """Mapping from subwords to network symbol IDs. Subwords unseen in training share the last ID.

    ``common`` is a size-limited lookup table of frequent words, with columns ``word``, ``uses``
    and ``subwords``.
    """

    pieces: Broadcast
    symbol_of: np.ndarray
    common: Broadcast

    def common_rows(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the row index in ``common`` of each distinct word, or -1 if it is missing."""
        common_words = self.common.value["word"]
        # Arrow rebuilds a hash table from the second argument on each call, so pass the smaller
        # array there.
        vocab_indices = (
            pc.index_in(common_words, vocabulary.cast(common_words.type))
            .fill_null(-1)
            .to_numpy()
        )
        row_indices = np.full(len(vocabulary) + 1, -1)
        row_indices[vocab_indices] = np.arange(len(common_words))
        return row_indices[:-1]

    def spell(
        self, words: TokenizedTexts, rows: np.ndarray, processor: SentencePieceProcessor
    ) -> Ragged:
        """Encode each text as symbol IDs followed by EOS. ``rows`` comes from ``common_rows``."""
        common_subwords = self.common.value["subwords"]
        is_rare = rows < 0
        rare_subwords = _subwords(processor, words.vocabulary.filter(is_rare))
        rows = np.where(is_rare, len(common_subwords) + is_rare.cumsum() - 1, rows)
        piece_ids = Ragged.from_binary(
            pa.concat_arrays([common_subwords, rare_subwords]).take(rows), TOKEN_ID
        )
        encoded_words = piece_ids.with_values(
            self.symbol_of[piece_ids.values]
        ).to_binary()
        encoded_texts = Ragged.from_binary(
            concatenate_by_position(encoded_words, words.positions), np.int32
        )
        return append_eos(encoded_texts, self.symbol_of[processor.eos_id()])

    def unseen_log_probability(self, symbols: Ragged) -> np.ndarray:
        """Return each text's log-probability correction for subwords unseen in training.

        These subwords share one symbol, so its probability is split uniformly among them.
        """
        unseen_id = self.symbol_of.max()
        occurrences = symbols.where(symbols.values == unseen_id).lengths
        return -log((self.symbol_of == unseen_id).sum()) * occurrences


@dataclass(frozen=True)
class TrainedNetwork:
    alphabet: SubwordVocabulary
    network: Network
    weights: np.ndarray

    def log10_probabilities(self, symbols: Ragged) -> np.ndarray:
        weights = self.network.unpack(self.weights)
        windows = Windows.over(symbols, self.network.shape)
        window_log_probs = [
            self.network.log_probabilities(weights, batch).sum(axis=1, dtype=np.float64)
            for batch in windows.batches(_SCORING_WINDOWS)
        ]
        text_log_probs = windows.starts.with_values(
            np.concatenate(window_log_probs)
        ).reduce()
        return (text_log_probs + self.alphabet.unseen_log_probability(symbols)) / log(
            10
        )


class CorpusModel(NamedTuple):
    counts: WordCounts
    trained: TrainedNetwork


def train_corpus_model(
    documents: DataFrame,
    piece_model_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> CorpusModel:
    """Count tokens across all documents and train the network on their subwords."""
    counts = count_words(documents)
    pieces = broadcast_file(documents.sparkSession, piece_model_path)
    subword_counts = _count_subwords(counts, pieces)
    model = _initialize_network(
        pieces, _broadcast_common_words(counts, pieces), subword_counts, settings
    )

    texts_df = select_ids_and_texts(documents)
    bucket = pmod(xxhash64("doc_id"), lit(sum(settings.round_shares)))
    start_bucket = 0
    for num_buckets in settings.round_shares:
        learning_rate = (
            settings.learning_rate * (settings.round_shares[0] / num_buckets) ** 0.5
        )
        train_partition = partial(
            _improve, model, settings.batch_windows, learning_rate, settings.epochs
        )
        round_df = texts_df.where(
            bucket.between(start_bucket, start_bucket + num_buckets - 1)
        )
        weights = _average_weights(round_df.mapInArrow(train_partition, "sums binary"))
        if weights is not None:
            model = TrainedNetwork(model.alphabet, model.network, weights)
        start_bucket += num_buckets
    return CorpusModel(counts, model)


def score_documents(
    documents: DataFrame, model: CorpusModel, max_common_words: int = _COMMON_WORDS
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each document.

    The unigram baseline assigns a token the probability (c + 0.5) / (N + 0.5 * (V + 1)), where c is
    its count, N is the total token count and V is the vocabulary size. At most ``max_common_words``
    counts are broadcast. The remaining words include no hot keys and are looked up with a join.
    """
    counts, trained = model
    if max_common_words != _COMMON_WORDS:
        common = _broadcast_common_words(
            counts, trained.alphabet.pieces, max_common_words
        )
        trained = replace(trained, alphabet=replace(trained.alphabet, common=common))
    score_partition = partial(_score_batches, trained, counts.documents)
    scored_df = select_ids_and_texts(documents).mapInArrow(
        score_partition, _SCORED_SCHEMA
    )
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))
    rare_stats_df = (
        scored_df.select("row", explode("other_words").alias("word"))
        .join(counts.table, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("known"),
            F.sum(F.log10(2 * col("uses") + 1)).alias("gain"),
        )
    )
    total_tokens = counts.words + counts.documents
    vocab_size = counts.distinct_words + bool(counts.documents)
    all_unknown_score = col("n_tokens") * log10(
        0.5 / (total_tokens + 0.5 * (vocab_size + 1))
    )
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("common_known") + zeroifnull("known")).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (all_unknown_score + col("common_gain") + zeroifnull("gain")).alias(
            "base_score"
        ),
        "score",
    )


def _count_subwords(counts: WordCounts, pieces: Broadcast) -> np.ndarray:
    processor = load_piece_model(pieces.value)
    partial_counts_df = counts.table.mapInArrow(
        partial(_subword_uses, pieces), "piece long, uses long"
    )
    totals = np.zeros(processor.vocab_size(), np.int64)
    for piece_id, count in partial_counts_df.groupBy("piece").sum("uses").collect():
        totals[piece_id] = count
    totals[processor.eos_id()] += counts.documents
    return totals


def _broadcast_common_words(
    counts: WordCounts, pieces: Broadcast, max_words: int = _COMMON_WORDS
) -> Broadcast:
    common = counts.commonest(max_words)
    words = common["word"].combine_chunks()
    word_counts = common["uses"].combine_chunks()
    subwords = _subwords(load_piece_model(pieces.value), words)
    batch = pa.record_batch({"word": words, "uses": word_counts, "subwords": subwords})
    return counts.table.sparkSession.sparkContext.broadcast(batch)


def _initialize_network(
    pieces: Broadcast,
    common: Broadcast,
    subword_counts: np.ndarray,
    settings: TrainingSettings,
) -> TrainedNetwork:
    """Build the initial network, partitioning the subwords into softmax classes.

    Subwords are sorted by frequency, with word-initial subwords grouped separately. Classes have
    equal sums of square-root counts, which minimises the softmax cost.
    """
    seen_ids = np.flatnonzero(subword_counts)
    seen_pieces = load_piece_model(pieces.value).id_to_piece(seen_ids.tolist())
    starts_word = np.array([piece.startswith("▁") for piece in seen_pieces], bool)
    sorted_ids = seen_ids[np.lexsort((-subword_counts[seen_ids], starts_word))]
    piece_to_symbol = np.full(len(subword_counts), len(seen_ids), np.int32)
    piece_to_symbol[sorted_ids] = np.arange(len(seen_ids))

    symbol_counts = np.append(subword_counts[sorted_ids], 1)
    cumulative_mass = np.sqrt(symbol_counts).cumsum()
    split_points = cumulative_mass.searchsorted(
        np.linspace(0, cumulative_mass[-1], settings.classes - 1, endpoint=False)
    )
    class_bounds = np.unique([*split_points, (~starts_word).sum(), len(symbol_counts)])
    network = Network(settings.shape, tuple(class_bounds.tolist()))
    weights = network.initial_weights(symbol_counts)
    return TrainedNetwork(
        SubwordVocabulary(pieces, piece_to_symbol, common), network, weights
    )


def _average_weights(task_weights_df: DataFrame) -> np.ndarray | None:
    """Compute the weighted mean of per-task weights, aggregating in two stages to spread load."""
    num_partitions = isqrt(get_shuffle_partitions(task_weights_df.sparkSession))
    partial_sums_df = task_weights_df.repartition(num_partitions).mapInArrow(
        _sum_weights, task_weights_df.schema
    )
    total = sum(np.frombuffer(row.sums) for row in partial_sums_df.toLocalIterator())
    return (total[:-1] / total[-1]).astype(np.float32) if np.any(total) else None


def _sum_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(row.as_buffer()) for batch in batches for row in batch["sums"]
    )
    if np.any(total):
        yield pa.record_batch({"sums": [total.tobytes()]})


def _subwords(processor: SentencePieceProcessor, words: pa.Array) -> pa.BinaryArray:
    return segment_strings(processor.encode, words)


def _subword_uses(
    pieces: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = load_piece_model(pieces.value)
    totals = np.zeros(processor.vocab_size(), np.int64)
    for batch in batches:
        piece_ids = Ragged.from_binary(_subwords(processor, batch["word"]), TOKEN_ID)
        np.add.at(
            totals,
            piece_ids.values,
            np.repeat(batch["uses"].to_numpy(), piece_ids.lengths),
        )
    yield pa.record_batch({"piece": np.flatnonzero(totals), "uses": totals[totals > 0]})


def _encode_batches(
    alphabet: SubwordVocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray, Ragged]]:
    processor = load_piece_model(alphabet.pieces.value)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words = split_words(pc.ascii_lower(batch["text"]))
        row_indices = alphabet.common_rows(words.vocabulary)
        yield batch, words, row_indices, alphabet.spell(words, row_indices, processor)


def _improve(
    model: TrainedNetwork,
    rows: int,
    rate: float,
    epochs: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a local copy of the model on one partition.

    Yields the weights scaled by the partition's subword count, with that count appended.
    """
    trainer = Trainer(model.network, model.weights)
    rng = np.random.default_rng(TaskContext.get().partitionId())
    num_subwords = 0
    for *_, symbols in _encode_batches(model.alphabet, batches):
        windows = Windows.over(symbols, model.network.shape)
        for _ in range(epochs):
            for batch in windows.batches(rows, rng):
                trainer.step(batch, rate)
        num_subwords += len(symbols.values)
    if num_subwords:
        scaled_weights = num_subwords * np.append(trainer.weights, 1).astype(np.float64)
        yield pa.record_batch({"sums": [scaled_weights.tobytes()]})


def _score_batches(
    model: TrainedNetwork, ends: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each text with the network and compute baseline terms for common words and EOS.

    ``gain`` is the baseline's log10 probability ratio of those tokens to unknown tokens. ``ends``
    is the number of EOS tokens in the training data.
    """
    common_counts = np.append(model.alphabet.common.value["uses"].to_numpy(), 0)
    for batch, words, row_indices, symbols in _encode_batches(model.alphabet, batches):
        word_counts = common_counts[row_indices]
        word_ids = words.positions
        gain = word_ids.with_values(
            np.log10(2 * word_counts + 1)[word_ids.values]
        ).reduce()
        rare_ids = word_ids.where((word_counts == 0)[word_ids.values])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": word_ids.lengths + 1,
                "score": model.log10_probabilities(symbols),
                "common_known": word_ids.lengths - rare_ids.lengths + bool(ends),
                "common_gain": gain + log10(2 * ends + 1),
                "other_words": rare_ids.with_values(
                    words.vocabulary.take(rare_ids.values)
                ).to_lists(),
            }
        )
