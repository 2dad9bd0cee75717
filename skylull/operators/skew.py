"""Join a large DataFrame to its stored per-key summary when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from skylull.session import get_shuffle_partitions
from skylull.sources.tables import is_small


def join_summary_with_skew_handling(
    df: DataFrame,
    summary: DataFrame,
    path: str,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a summary table stored at ``path`` that has one row per key and a ``weight`` column.

    A small summary is broadcast. Otherwise, each hot key (one exceeding a partition's share of the
    total weight) is salted in proportion to its weight. Hot keys cannot outnumber the partitions.
    """
    if is_small(df.sparkSession, path):
        return df.join(broadcast(summary.drop("weight")), list(join_keys), how)
    weight_per_partition = summary.agg(
        F.sum("weight")
    ).scalar() / get_shuffle_partitions(df.sparkSession)
    with_salt_counts = summary.withColumn(
        "salts", ceil(col("weight") / weight_per_partition)
    ).drop("weight")
    hot_keys = broadcast(
        with_salt_counts.where(col("salts") > 1).select(*join_keys, "salts")
    )
    salt = spark_partition_id() % coalesce("salts", lit(1))
    salted_df = (
        df.join(hot_keys, list(join_keys), "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    salted_summary = with_salt_counts.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    return salted_df.join(salted_summary.drop("salts"), [*join_keys, "salt"], how).drop(
        "salt"
    )
