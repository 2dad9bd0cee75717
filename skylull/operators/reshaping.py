"""Union DataFrames and explode single rows into multiple rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(*variants: Mapping[str, Column]) -> Column:
    """Explode each row into one row per variant, equivalent to a union but with a single scan."""
    structs = [
        struct(*(value.alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return inline(array(*structs))
