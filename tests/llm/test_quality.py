import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from skylull.llm.additive_model import BoostingSettings, fit_additive_model
from skylull.llm.quality import (
    FEATURES,
    drop_low_quality,
    fit_quality_model,
    quality_score,
    extract_text_features,
)
from skylull.llm.queries import in_fold, quality_scores, read_table
from tests.llm.support import edge_case_rows, make_documents_df, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def accuracy(model, features, labels) -> float:
    return ((model.probabilities(features) >= 0.5) == labels).mean()


def test_main_effects_learn_interval_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_labels = abs(features[:, 1] - 0.5) < 0.2
    noisy_labels = (true_labels ^ (rng.random(6000) < 0.1)).astype(float)
    model = fit_additive_model(
        features[:4000], noisy_labels[:4000], BoostingSettings(pairs=0)
    )
    assert accuracy(model, features[4000:], true_labels[4000:]) > 0.98


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(1).random((4000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)
    main_effects_model = fit_additive_model(
        features[:3000], labels[:3000], BoostingSettings(pairs=0)
    )
    interaction_model = fit_additive_model(
        features[:3000], labels[:3000], BoostingSettings(pairs=1)
    )
    assert interaction_model.terms[-1].features == (0, 3)
    assert accuracy(main_effects_model, features[3000:], labels[3000:]) < 0.6
    assert accuracy(interaction_model, features[3000:], labels[3000:]) > 0.93


def test_text_features_match_hand_computed_values():
    row, empty_row = extract_text_features(
        pa.array(["Go go 12 #\nGo go 12 #\n\nend.", ""])
    )
    features = dict(zip(FEATURES, row))
    assert features["upper_case"] == features["symbols"] == 2 / 27
    assert features["words_without_letters"] == 4 / 9
    assert features["repeated_words"] == 5 / 9
    assert features["repeated_trigrams"] == 2 / 7
    assert features["repeated_lines"] == 1 / 3
    assert not empty_row.any()


def test_predicts_held_out_labels_without_leakage(spark, corpus, tmp_path):
    scores = quality_scores(spark, corpus)
    labels = read_table(spark, corpus, "labels")
    held_out = scores.where("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            > 0.9
        )

    flipped_label = when(in_fold(1, 3), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents = read_table(spark, corpus, "documents").select("doc_id", "text")
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores.collect()
    )


def test_scores_edge_cases_and_drops_low_quality_rows(spark):
    clean_rows = [(1000 + seed, generate_text(seed, 20 + seed)) for seed in range(60)]
    spam_rows = [(2000 + seed, "BUY!! $$$ " * (10 + seed)) for seed in range(30)]
    labels = [
        *((doc_id, 1) for doc_id, _ in clean_rows),
        *((doc_id, 0) for doc_id, _ in spam_rows),
    ]
    labels += [(None, 0), (1, None), (100, 1), (100, 1), (101, 0), (101, 1), (9999, 0)]
    rows = [*edge_case_rows(), *clean_rows, *spam_rows]
    documents = make_documents_df(spark, rows)
    model = fit_quality_model(
        documents, spark.createDataFrame(labels, LABEL_SCHEMA), max_rows=70
    )

    scored = documents.select("doc_id", quality_score(model)).collect()
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    assert dict(scored)[0] == dict(scored)[1]
    filtered_df = drop_low_quality(documents, model)
    assert filtered_df.dtypes == documents.dtypes
    filtered_rows = {(row.doc_id, row.text) for row in filtered_df.collect()}
    assert filtered_rows >= set(clean_rows) and not filtered_rows & set(spam_rows)


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_model_fit_without_labels_keeps_all_rows(spark, rows):
    documents = make_documents_df(spark, rows)
    model = fit_quality_model(documents, spark.createDataFrame([], LABEL_SCHEMA))
    assert [row[0] for row in documents.select(quality_score(model)).collect()] == [
        0.5
    ] * len(rows)
    assert drop_low_quality(documents, model).count() == len(rows)
