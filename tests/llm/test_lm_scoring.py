from collections import Counter
from math import isfinite, log10

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from skylull.llm import lm_scoring
from skylull.llm.lm_scoring import TrainingSettings, score_documents, train_corpus_model
from skylull.llm.queries import language_model_scores
from tests.llm.brute_force import split_words
from tests.llm.support import edge_case_rows, make_documents_df, generate_text

END = " "
TRAINING_ROWS = [
    *edge_case_rows()[::2],
    *((200 + seed, generate_text(seed, 150)) for seed in range(300)),
]


@pytest.fixture(scope="module")
def model(spark, piece_model):
    documents = make_documents_df(spark, TRAINING_ROWS)
    return train_corpus_model(
        documents, piece_model, TrainingSettings(batch_windows=64)
    )


@pytest.mark.parametrize("common_words", [0, 50, 10**6])
def test_base_scores_are_exact_for_any_broadcast_size(spark, model, common_words):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*split_words(text), END]
    )
    total = counts.total()
    expected = []
    for doc_id, text in edge_case_rows():
        token_counts = [counts[token] for token in [*split_words(text), END]]
        base_score = sum(
            log10((c + 0.5) / (total + 0.5 * (len(counts) + 1))) for c in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(c > 0 for c in token_counts),
                total,
                round(base_score, 5),
            )
        )

    assert len(model.counts.commonest(common_words)) <= common_words
    scored = score_documents(
        make_documents_df(spark, edge_case_rows()), model, common_words
    ).collect()
    assert Counter((*row[:4], round(row.base_score, 5)) for row in scored) == Counter(
        expected
    )
    assert all(isfinite(row.score) and row.score < 0 for row in scored)


def test_scores_cover_full_text_and_ignore_case_and_whitespace(spark, model):
    text = generate_text(9000, 2000)
    texts = [
        text,
        f"  {text.upper()}\n",
        f"{text} {generate_text(9001, 2000)}",
        text[::-1],
        None,
        "",
    ]
    scored = score_documents(
        make_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    original, reformatted, longer, backwards, null, empty = (
        row.score for row in sorted(scored)
    )
    assert reformatted == pytest.approx(original) and null == pytest.approx(empty)
    assert longer == pytest.approx(2 * original, rel=0.05)
    assert backwards < 2 * original


def test_tasks_segment_only_rare_words_into_subwords(model, piece_model, monkeypatch):
    original_subwords = lm_scoring._subwords
    segmented_words = []

    def spy_subwords(processor, words):
        segmented_words.extend(words.to_pylist())
        return original_subwords(processor, words)

    monkeypatch.setattr(lm_scoring, "_subwords", spy_subwords)
    alphabet = model.trained.alphabet
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    texts = [
        f"{generate_text(0, 150)} zzyzx {generate_text(1, 150)} qwghlm",
        "",
        generate_text(2, 150),
    ]
    [(*_, symbols)] = lm_scoring._encode_batches(
        alphabet, [pa.record_batch({"text": texts})]
    )
    ids = [
        [*sum(tokenizer.encode(split_words(text)), []), tokenizer.eos_id()]
        for text in texts
    ]
    assert [row.tolist() for row in symbols] == [
        alphabet.symbol_of[row].tolist() for row in ids
    ]
    assert segmented_words == ["zzyzx", "qwghlm"]


def test_scores_are_independent_of_common_word_limit(spark, model):
    documents = make_documents_df(spark, edge_case_rows())
    zero_limit_scores, small_limit_scores, default_scores = (
        sorted(
            row.score
            for row in score_documents(documents, model, *limit_args).collect()
        )
        for limit_args in ([0], [50], [])
    )
    assert zero_limit_scores == small_limit_scores == default_scores


def test_epoch_count_is_independent_of_corpus_size(spark, piece_model, monkeypatch):
    original_count_subwords = lm_scoring._count_subwords
    original_improve = lm_scoring._improve
    documents = make_documents_df(spark, [(1, generate_text(1, 100))]).coalesce(1)

    def count_epochs(scale: int) -> int:
        """Return the total epochs across tasks when subword counts are multiplied by `scale`."""
        total_epochs = spark.sparkContext.accumulator(0)

        def spy_improve(model, rows, rate, epochs, batches):
            total_epochs.add(epochs)
            return original_improve(model, rows, rate, epochs, batches)

        monkeypatch.setattr(
            lm_scoring,
            "_count_subwords",
            lambda *args: original_count_subwords(*args) * scale,
        )
        monkeypatch.setattr(lm_scoring, "_improve", spy_improve)
        train_corpus_model(documents, piece_model)
        return total_epochs.value

    assert count_epochs(1) == count_epochs(10**6) > 0


def test_attention_outperforms_unigrams_on_held_out_documents(spark, data_root):
    held_out = (
        language_model_scores(spark, str(data_root / "sf0.1"))
        .where("held_out")
        .collect()
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_training_on_empty_input_gives_uniform_subword_distribution(spark, piece_model):
    empty_df = make_documents_df(spark, [])
    model = train_corpus_model(empty_df, piece_model)
    assert score_documents(empty_df, model).count() == 0
    row = score_documents(
        make_documents_df(spark, [(1, "unheard of words")]), model
    ).first()
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    num_subwords = len(tokenizer.encode("unheard of words")) + 1
    assert tuple(row) == (
        1,
        4,
        0,
        0,
        0,
        pytest.approx(-num_subwords * log10(tokenizer.vocab_size())),
    )
