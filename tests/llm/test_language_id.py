import numpy as np
import pytest
from pyspark.sql.functions import lit

from skylull.llm.language_id import (
    Evidence,
    drop_other_languages,
    estimate_proportions,
    fit_language_model,
    predict_language_mixture,
)
from skylull.llm.queries import predicted_languages, read_table
from skylull.llm.ragged import Ragged
from tests.llm.support import (
    SYLLABLES,
    edge_case_rows,
    make_documents_df,
    generate_text,
)

# Syllables for three synthetic languages.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "uch sch ö ein ung zw ür pf eit".split(),
    "cc": "ви да но ст ра ко ль ть".split(),
}


def generate_language_text(language: str, num_words: int, seed: int = 999) -> str:
    return generate_text(seed, num_words, LANGUAGES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 200, seed))
        for lang in LANGUAGES
        for seed in range(10)
    ]
    rows += [
        (None, generate_language_text("bb", 50)),
        ("aa", None),
        ("dd", "123 ..."),
        ("und", "zzz"),
    ]
    return fit_language_model(spark.createDataFrame(rows, "lang string, text string"))


def identify_languages(spark, model, *texts):
    documents = make_documents_df(spark, list(enumerate(texts)))
    return [
        row[0] for row in documents.select(predict_language_mixture(model)).collect()
    ]


def test_fit_uses_only_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_fit_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="more than 500 different values"):
        fit_language_model(spark.range(501).selectExpr("id AS lang", "'word' AS text"))


def test_em_converges_to_maximum_likelihood_proportions():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 5, 60).astype(np.float32)
    likelihoods = rng.random((2, 60)) ** 3
    evidence = Evidence(
        Ragged(counts, np.array([0, 60])), likelihoods.astype(np.float32)
    )
    grid = np.linspace(0, 1, 1001)
    expected = grid[
        (np.log(np.column_stack([grid, 1 - grid]) @ likelihoods) @ counts).argmax()
    ]
    assert estimate_proportions(evidence, np.ones((2, 1)), 1e-5)[0, 0] == pytest.approx(
        expected, 0.01
    )


def test_estimates_mixture_proportions_and_ignores_single_foreign_word(spark, model):
    bilingual, trilingual, near_monolingual = identify_languages(
        spark,
        model,
        f"{generate_language_text('aa', 30)} {generate_language_text('bb', 70).upper()}",
        f"{generate_language_text('aa', 100)} {generate_language_text('bb', 40)} {generate_language_text('cc', 60)}",
        f"{generate_language_text('aa', 300)} {generate_language_text('bb', 1)}",
    )
    assert (bilingual.lang_pred, bilingual.shares) == (
        "bb",
        pytest.approx({"aa": 0.3, "bb": 0.7}, abs=0.02),
    )
    assert trilingual.shares == pytest.approx(
        {"aa": 0.5, "bb": 0.2, "cc": 0.3}, abs=0.02
    )
    assert (near_monolingual.shares, near_monolingual.score) == ({"aa": 1.0}, 1.0)


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    texts = [*(text for _, text in edge_case_rows()), "12 ?! 🙂", "́"]
    for text, prediction in zip(
        texts, identify_languages(spark, model, *texts), strict=True
    ):
        if any(character.isalpha() for character in text or ""):
            assert prediction.lang_pred in model.languages and 0 < prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0.0, {})


def test_ties_are_broken_alphabetically(spark):
    same_text_df = spark.createDataFrame(
        [("y", "same words"), ("x", "same words")], ["lang", "text"]
    )
    assert identify_languages(spark, fit_language_model(same_text_df), "same")[0][
        :2
    ] == ("x", 0.5)


def test_filter_keeps_target_languages_and_preserves_schema(spark, model):
    mixed_text = " ".join(generate_language_text(lang, 50) for lang in LANGUAGES)
    rows = [
        (1, generate_language_text("aa", 40)),
        (2, generate_language_text("cc", 40)),
        (3, None),
        (4, "42"),
        (5, mixed_text),
    ]
    documents = make_documents_df(spark, [*rows, rows[0]])
    filtered_df = drop_other_languages(documents, model)
    assert filtered_df.dtypes == documents.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 1, 2]
    assert [
        row.doc_id for row in drop_other_languages(documents, model, ["cc"]).collect()
    ] == [2]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, []).withColumn("lang", lit("aa"))
    model = fit_language_model(empty_df)
    assert drop_other_languages(empty_df, model).count() == 0
    assert identify_languages(spark, model, "words")[0].lang_pred == "und"
    assert (
        drop_other_languages(
            make_documents_df(spark, [(1, "words"), (2, "3")]), model
        ).count()
        == 1
    )


def test_accuracy_on_held_out_documents(spark, corpus):
    held_out_df = predicted_languages(spark, corpus).where("held_out")
    rows = held_out_df.join(read_table(spark, corpus, "documents"), "doc_id").collect()
    assert (
        len(rows) > 200 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.99
    )
