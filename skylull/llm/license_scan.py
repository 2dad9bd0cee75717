"""Detect licence texts and notices in documents using only built-in Spark functions.

Each text is normalised to an array of lowercase words. Each template is compared with every sliding
window of the same word count, ignoring line and sentence boundaries. To catch longer or shorter
variants, it is also compared with every sentence, line and paragraph, and with the full text.
A candidate *passage* matches if its Dice coefficient over distinct word bigrams meets a threshold.

Licences can resemble or contain each other, so each bigram occurrence is assigned to at most one
match. Matches are prioritised by *evidence*: the number of shared bigrams minus unshared bigrams.

Two lossless filters prune candidates before any set comparison. The set sizes must be close enough
to meet the threshold, and the passage must contain one of the template's *key* bigrams, a subset
large enough that every match includes at least one. Document text is never shuffled.

Null and empty texts have no licence. Rows with the same ``doc_id``, including null, are reported as
one document. Ties go to the licence that sorts first. Empty input produces empty output.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    explode_outer,
    from_json,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skylull.llm.license_templates import TEMPLATES, Template
from skylull.llm.texts import select_ids_and_texts
from skylull.sources.scratch import broadcast_if_few_rows

MIN_PERCENT = 80
# Sentence, line and paragraph delimiters. Each matches a subset of the previous one's boundaries.
_PASSAGE_DELIMITERS = (r"[.!?]\s|\n", r"\n", r"\n\s*\n")
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_PASSAGE_COLUMNS = (
    "doc_id text_hash start passage license template_bigrams template_size".split()
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Return one row per document with its best ``license`` and ``dice``, and all ``licenses``.

    If no passage matches, ``license`` and ``dice`` are null and ``licenses`` is empty.
    """
    matches_df = match_passages(documents, templates, min_percent)
    doc_ids_df = documents.select(col("doc_id").cast("long"))
    return (
        doc_ids_df.unionByName(matches_df, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*_best_match(), sort_array(collect_set("license")).alias("licenses"))
    )


def match_passages(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Return ``doc_id, license, dice`` per matching passage, resolving overlaps by evidence."""
    templates_df = _build_template_sets(documents.sparkSession, templates)
    templates_df = templates_df.withColumn("keys", _key_bigrams(min_percent))
    max_bigrams = sum(len(template.text) for template in templates) // 2
    keys_df = templates_df.select(
        "template", "template_size", explode("keys").alias("key")
    )
    keys_df = broadcast_if_few_rows(keys_df, max_bigrams)
    template_sets_df = broadcast_if_few_rows(
        templates_df.drop("template_size"), max_bigrams
    )

    texts_df = _with_bigrams(
        select_ids_and_texts(documents).withColumn("text_hash", xxhash64("text"))
    )
    passages_df = _extract_delimited_passages(
        texts_df, keys_df, template_sets_df, min_percent
    ).unionByName(
        _extract_sliding_passages(texts_df, keys_df, template_sets_df, min_percent)
    )
    passage_size = size(array_distinct("passage"))
    num_shared = _count_shared_bigrams(col("passage"))
    total_size = passage_size + col("template_size")
    matches_df = passages_df.where(
        _meets_dice_threshold(num_shared, passage_size, min_percent)
    )
    matches_df = _with_optimizer_barrier(
        matches_df, "foreign", array_except("passage", "template_bigrams")
    )
    match = struct(
        (total_size - 3 * num_shared).alias("negated_evidence"),
        "license",
        "start",
        (2 * num_shared / total_size).alias("dice"),
        transform("passage", lambda bigram: ~array_contains("foreign", bigram)).alias(
            "takes"
        ),
    )
    return (
        matches_df.select("doc_id", "text_hash", match.alias("match"))
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_list("match")).alias("matches"))
        .select("doc_id", inline(_select_non_overlapping_matches(col("matches"))))
        .select("doc_id", "license", "dice")
    )


def _best_match() -> tuple[Column, Column]:
    sort_key = when(col("license").isNotNull(), struct(-col("dice"), "license"))
    return min_by("license", sort_key).alias("license"), F.max("dice").alias("dice")


def _count_shared_bigrams(bigrams: Column) -> Column:
    return size(array_intersect(bigrams, "template_bigrams"))


def _meets_dice_threshold(
    num_shared: Column, passage_size: Column, min_percent: int
) -> Column:
    return 200 * num_shared.cast("long") >= min_percent * (
        passage_size + col("template_size")
    )


def _extract_delimited_passages(
    texts_df: DataFrame,
    keys_df: DataFrame,
    template_sets_df: DataFrame,
    min_percent: int,
) -> DataFrame:
    """Extract sentences, lines, paragraphs and full texts, joined to their candidate templates."""
    # ``gaps[n]`` is the separator that follows the first n words.
    df = _with_optimizer_barrier(
        texts_df, "gaps", split(lower("text"), _WORD_PATTERN)
    ).drop("text")
    num_words = size("bigrams") + 1

    def filter_boundaries(delimiter: str, positions: Column) -> Column:
        return F.filter(
            positions, lambda i: (i % num_words == 0) | get("gaps", i).rlike(delimiter)
        )

    def build_spans(boundaries: Column) -> Column:
        return _map_adjacent_pairs(
            boundaries, lambda a, b: struct((a + 1).alias("start"), b.alias("stop"))
        )

    boundaries, spans = sequence(lit(0), num_words), [
        build_spans(array(lit(0), num_words))
    ]
    for level, delimiter in enumerate(_PASSAGE_DELIMITERS):
        df, boundaries = _with_optimizer_barrier(
            df, f"cuts_{level}", filter_boundaries(delimiter, boundaries)
        ), col(f"cuts_{level}")
        spans.append(build_spans(boundaries))
    df = df.select("doc_id", "text_hash", "bigrams", concat(*spans).alias("spans"))
    df = _with_optimizer_barrier(df, "spans", col("spans")).select(
        "*", inline_outer("spans")
    )
    df = _with_optimizer_barrier(
        df, "passage", F.slice("bigrams", "start", col("stop") - col("start"))
    )
    df = _with_optimizer_barrier(df, "own", array_distinct("passage"))

    passage_size = size("own")
    size_filter = _meets_dice_threshold(
        least(passage_size, col("template_size")), passage_size, min_percent
    )
    return (
        df.withColumn("bigram", explode_outer("own"))
        .join(keys_df, (col("bigram") == col("key")) & size_filter)
        .join(template_sets_df, "template")
        .where(col("key") == array_min(array_intersect("own", "keys")))
        .select(*_PASSAGE_COLUMNS)
    )


def _extract_sliding_passages(
    texts_df: DataFrame,
    keys_df: DataFrame,
    template_sets_df: DataFrame,
    min_percent: int,
) -> DataFrame:
    """Extract template-length sliding windows anchored on key bigrams.

    To avoid duplicates, each window is emitted only for the first anchor it contains.
    """
    anchors_df = (
        texts_df.select("*", posexplode_outer("bigrams").alias("offset", "key"))
        .join(keys_df, "key")
        .join(template_sets_df, "template")
    )
    anchor = col("offset") + 1
    length = col("template_length")
    min_start = greatest(anchor - length + 1, lit(1))
    max_shared = _count_shared_bigrams(
        F.slice("bigrams", min_start, anchor + length - min_start)
    )
    anchors_df = anchors_df.where(
        _meets_dice_threshold(max_shared, max_shared, min_percent)
    )

    preceding = reverse(F.slice("bigrams", min_start, anchor - min_start))
    prev_key_distance = array_position(
        preceding, get(array_intersect(preceding, "keys"), 0)
    )
    first_start = coalesce(anchor - prev_key_distance.cast("int") + 1, min_start)
    last_start = least(anchor, size("bigrams") - length + 1)
    windows_df = anchors_df.withColumn(
        "start",
        explode(when(first_start <= last_start, sequence(first_start, last_start))),
    )
    windows_df = _with_optimizer_barrier(
        windows_df, "passage", F.slice("bigrams", "start", length)
    )
    return windows_df.select(*_PASSAGE_COLUMNS)


def _select_non_overlapping_matches(matches: Column) -> Column:
    """Greedily select a text's matches in order, skipping any that reuse an assigned bigram."""

    def has_overlap(left: Column, right: Column) -> Column:
        shift = left["start"] - right["start"]
        spans_overlap = (shift < size(right["takes"])) & (-shift < size(left["takes"]))
        return spans_overlap & exists(
            sequence(lit(0), size(left["takes"]) - 1),
            lambda i: get(left["takes"], i)
            & get(right["takes"], i + shift).eqNullSafe(True),
        )

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        is_overlapping = exists(acc, lambda selected: has_overlap(match, selected))
        return when(is_overlapping, acc).otherwise(concat(acc, array(match)))

    return aggregate(matches, F.slice(matches, 1, 0), append_if_disjoint)


def _with_optimizer_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Exploding a single-element array prevents the optimiser from inlining the expression into
    downstream filters and projections.
    """
    return df.withColumn(col_name, explode(array(expr)))


def _map_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    num_pairs = greatest(size(values) - 1, lit(0))
    return zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), combine
    )


def _with_bigrams(df: DataFrame) -> DataFrame:
    """Add a ``bigrams`` column with the 64-bit hash of each word bigram in ``text``, in order."""
    normalized_text = replace(lower("text"), lit("licence"), lit("license"))
    df = _with_optimizer_barrier(
        df, "words", regexp_extract_all(normalized_text, lit(_WORD_PATTERN), 0)
    )
    bigrams = _map_adjacent_pairs(col("words"), lambda a, b: xxhash64(a, b))
    return _with_optimizer_barrier(df, "bigrams", bigrams).drop("words")


def _build_template_sets(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    templates_json = json.dumps(
        [{"template": i, **template._asdict()} for i, template in enumerate(templates)]
    )
    rows = from_json(
        lit(templates_json),
        "array<struct<template: int, license: string, text: string>>",
    )
    return _with_bigrams(spark.range(1, numPartitions=1).select(inline(rows))).select(
        "template",
        "license",
        array_distinct("bigrams").alias("template_bigrams"),
        size(array_distinct("bigrams")).cast("long").alias("template_size"),
        size("bigrams").alias("template_length"),
    )


def _key_bigrams(min_percent: int) -> Column:
    """Return a template's trailing bigrams, used as join keys to find candidate passages.

    There is one more key than the number of bigrams the smallest matching passage can omit, so
    every match contains at least one key.
    """
    min_shared = ceil(col("template_size") * min_percent / (200 - min_percent))
    start = greatest(min_shared, lit(1)).cast("int")
    return F.slice("template_bigrams", start, size("template_bigrams"))
