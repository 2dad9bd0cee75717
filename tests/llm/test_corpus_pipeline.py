import re
from collections import defaultdict

from pyspark.sql.functions import lit

import corpus_pipeline
from skylull.llm.queries import read_table
from tests.llm.brute_force import label_near_duplicates
from tests.llm.support import (
    CLASHING_NAMES,
    edge_case_rows,
    make_documents_df,
    unpack_token_ids,
)


def test_each_stage_takes_effect_and_keeps_clean_documents(
    spark, corpus, encode, tmp_path
):
    edge_cases = [
        (doc_id and doc_id + 10**6, text) for doc_id, text in edge_case_rows()[1:]
    ]
    docs = read_table(spark, corpus, "documents")
    docs = docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))
    docs = docs.unionByName(
        make_documents_df(spark, edge_cases), allowMissingColumns=True
    )
    input_dtypes = docs.dtypes
    stage_rows = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, corpus).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        stage_rows[name] = docs.collect()

    labels = {
        row.doc_id: row.quality for row in read_table(spark, corpus, "labels").collect()
    }
    retained_labels = [
        labels[row.doc_id] for row in stage_rows["quality"] if row.doc_id in labels
    ]
    assert (
        retained_labels.count(1) >= 0.99 * sum(labels.values())
        and retained_labels.count(0) <= 3
    )
    assert len(stage_rows["language"]) >= 0.98 * len(stage_rows["quality"])
    assert all(any(map(str.isalpha, row.text)) for row in stage_rows["language"])
    assert (
        set(stage_rows["exact_dedup"])
        < set(stage_rows["language"])
        <= set(stage_rows["quality"])
    )

    def remove_whitespace(rows):
        return [re.sub(r"[\x20\x09-\x0D]", "", row.text) for row in rows]

    assert sorted(remove_whitespace(stage_rows["exact_dedup"])) == sorted(
        set(remove_whitespace(stage_rows["language"]))
    )
    dedup_labels = label_near_duplicates(
        [(row.doc_id, row.text) for row in stage_rows["exact_dedup"]], 5
    )
    expected_rows = {
        row for row, label in zip(stage_rows["exact_dedup"], dedup_labels) if label[3]
    }
    assert (
        set(stage_rows["near_dedup"]) == expected_rows < set(stage_rows["exact_dedup"])
    )

    tokens_by_doc = defaultdict(list)
    for chunk in sorted(stage_rows["packing"], key=lambda chunk: chunk.piece):
        tokens_by_doc[chunk.doc_id] += unpack_token_ids(chunk.token_ids)
    assert set(tokens_by_doc) == {row.doc_id for row in expected_rows}
    assert all(
        tokens_by_doc[row.doc_id] == [*encode(row.text), 0]
        for row in expected_rows
        if row.lang
    )


def test_pipeline_handles_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, corpus, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == 0 and "sequence_id" in packed.columns
