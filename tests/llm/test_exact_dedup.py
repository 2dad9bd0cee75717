import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, sha2, when

from skylull.llm.exact_dedup import (
    BloomSettings,
    drop_exact_duplicates,
    mark_exact_duplicates,
    split_by_bloom_filter,
)
from tests.llm.support import (
    edge_case_rows,
    make_documents_df,
    get_physical_plan,
    generate_text,
)

ROWS = [
    *edge_case_rows(),
    (200, "a b c"),
    (201, "a  b\n\nc"),
    (202, "ab\t\t\t\tc"),
    (None, "abc    "),
    (203, "A b c"),
    (204, "a b c"),
    *((300 + i, generate_text(i % 40, 12)) for i in range(100)),
    *((500 + i, "one large group") for i in range(200)),
]


def expected_dedup_labels(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(stripped.encode()).hexdigest()].append(
            (doc_id, text or "")
        )
    labels = Counter()
    for digest, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0] or 0))
        for rank, (doc_id, _) in enumerate(members):
            labels[doc_id, members[0][0], len(members), rank == 0, digest] += 1
    return labels


@pytest.mark.parametrize(
    "settings", [BloomSettings(), BloomSettings(bits_per_row=1), BloomSettings(32, 3)]
)
def test_labels_match_reference_regardless_of_bloom_filter_saturation(spark, settings):
    labels = mark_exact_duplicates(make_documents_df(spark, ROWS), settings)
    assert Counter(map(tuple, labels.collect())) == expected_dedup_labels(ROWS)


def test_dedup_keeps_one_complete_row_per_group(spark):
    documents = make_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert get_physical_plan(deduplicated).count("sha2(") == 2
    expected = Counter(label[0] for label in expected_dedup_labels(ROWS) if label[3])
    rows = deduplicated.collect()
    assert Counter(row.doc_id for row in rows) == expected
    assert all((row.doc_id, row.text) in ROWS and row.kept == "kept" for row in rows)


def test_unique_rows_pass_bloom_filter_without_shuffle_or_python_udf(spark):
    key = when(col("id") < 600, col("id") % 200).otherwise(col("id"))
    df = spark.range(20_000).select(
        "id", sha2(key.cast("string"), 256).alias("text_sha256")
    )
    unique, candidates = split_by_bloom_filter(df, BloomSettings())
    candidate_ids = {row.id for row in candidates.collect()}
    assert candidate_ids >= set(range(600))
    assert len(candidate_ids) < 2000
    assert unique.count() == 20_000 - len(candidate_ids)
    assert not re.search("hashpartitioning|Python|Arrow", get_physical_plan(unique))


def test_empty_input_returns_empty_results(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        mark_exact_duplicates(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )
