"""Deterministic, size-limited sampling for model fitting, independent of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def sample_by_id(
    df: DataFrame, id_column: str, row_count: int, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows by id hash from ``row_count`` rows with unique ids.

    Pre-filtering to about twice ``max_rows`` keeps the final sort small.
    """
    hash_bucket = pmod(xxhash64(id_column, lit(max_rows)), lit(max(row_count, 1)))
    return (
        df.where(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, id_column)
        .limit(max_rows)
    )
