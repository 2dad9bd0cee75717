"""Predict a filed flight's market segment from its operator and aircraft.

The model is a lookup table. For each feature set, such as the operator or the tail number, it maps
every value to its most frequent segment in the training data and a confidence score. A flight gets
the prediction with the highest confidence. Fitting is a single counting pass. Each feature set is
stored and joined as its own partition, so high-cardinality tail numbers do not prevent the other
feature sets from being broadcast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    greatest,
    lit,
    log2,
    posexplode,
    struct,
)

from skylull.functions.times import midnight
from skylull.operators.skew import join_summary_with_skew_handling
from skylull.sources.scratch import materialize
from skylull.sources.storage import Storage

VOTE_SCHEMA = "clue bigint, confidence double, segment string, weight bigint"

FEATURE_SETS = (
    ("registration",),
    ("ac_operator", "typecode"),
    ("ac_operator", "icao_flight_type"),
    ("typecode", "icao_flight_type"),
    ("size_class", "icao_flight_type"),
)
# Fallback: the empty feature set matches every flight and predicts the most frequent segment.
EMPTY_FEATURE_SET = ()


class SegmentModel:
    """Segment classifier for current filed flights, saved by ``fit`` and loaded by ``score``."""

    def __init__(self, path: str, aircraft: DataFrame) -> None:
        self._path = path
        size_class = floor(log2(col("passengers") + 1)).alias("size_class")
        self._sizes = aircraft.select(col("code").alias("typecode"), size_class)

    def fit(self, flights_df: DataFrame) -> None:
        feature_hashes = posexplode(
            array(*map(_hash_feature_set, (*FEATURE_SETS, EMPTY_FEATURE_SET)))
        ).alias("kind", "clue")
        counts_df = (
            flights_df.where(col("market_segment").isNotNull())
            .join(self._sizes, "typecode", "left")
            .select("market_segment", feature_hashes)
            .groupBy("kind", "clue", "market_segment")
            .count()
        )
        # Smooth by adding one to the denominator, so values with few flights get lower confidence.
        votes_df = counts_df.groupBy("kind", "clue").agg(
            (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
            F.max(struct("count", "market_segment"))["market_segment"].alias("segment"),
            F.sum("count").alias("weight"),
        )
        with Storage(flights_df.sparkSession).staged(self._path) as staging_dir:
            votes_df.write.partitionBy("kind").parquet(staging_dir)

    def score(self, flights_df: DataFrame) -> DataFrame:
        spark = flights_df.sparkSession
        if not Storage(spark).is_finished(self._path):
            raise FileNotFoundError(
                f"the stored model is missing or unfinished: {self._path}"
            )
        null_vote = lit(None).cast("struct<confidence: double, segment: string>")
        scored_df = flights_df.join(self._sizes, "typecode", "left").withColumn(
            "surest", null_vote
        )
        for path in Storage(spark).matching(self._path, "kind=*"):
            feature_set = (*FEATURE_SETS, EMPTY_FEATURE_SET)[
                int(path.rpartition("=")[2])
            ]
            lookup_df = spark.read.schema(VOTE_SCHEMA).parquet(path)
            votes_df = lookup_df.select(
                "clue", "weight", struct("confidence", "segment").alias("vote")
            )
            if feature_set == EMPTY_FEATURE_SET:
                scored_df = scored_df.withColumn(
                    "vote", votes_df.select("vote").scalar()
                )
            else:
                keyed_df = scored_df.withColumn("clue", _hash_feature_set(feature_set))
                scored_df = join_summary_with_skew_handling(
                    keyed_df, votes_df, path, ["clue"], "left"
                )
            scored_df = scored_df.withColumn("surest", greatest("surest", "vote")).drop(
                "vote"
            )
        return scored_df.select(
            "flight_id",
            "market_segment",
            col("surest.segment").alias("predicted_segment"),
        )

    def backtest(self, flights_df: DataFrame, split_date: date) -> DataFrame:
        """Train on labelled flights filed to depart before ``split_date`` and score all others."""
        is_before_split = (col("filed_departure") < midnight(split_date)).eqNullSafe(
            True
        )
        feature_cols = sorted(
            {name for cols in FEATURE_SETS for name in cols} - {"size_class"}
        )
        features_df = materialize(
            flights_df.select(
                "flight_id",
                "market_segment",
                *feature_cols,
                (is_before_split & col("market_segment").isNotNull()).alias(
                    "is_example"
                ),
            )
        )
        self.fit(features_df.where("is_example"))
        return self.score(features_df.where(~col("is_example")))


def _hash_feature_set(clue: tuple[str, ...]) -> Column:
    """Hash a feature set's column names and values into a join key. Null is a distinct value."""
    hash_args = [f"'{' '.join(clue)}'", *(f"{name} IS NULL, {name}" for name in clue)]
    return expr(f"xxhash64({', '.join(hash_args)})")
