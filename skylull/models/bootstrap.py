"""Bootstrap confidence intervals for the change in mean departure delay, pre-COVID to COVID.

Uses a Poisson bootstrap (Hanley and MacGibbon, 2006): each resample weights every flight with an
independent Poisson(1) draw. An airport's data can therefore be resampled in separate buckets and
summed, and n flights with the same delay need only one Poisson(n) draw.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    least,
    lit,
    percentile,
    try_divide,
    when,
    xxhash64,
)

from skylull.session import get_shuffle_partitions
from skylull.study import DEFAULT_STUDY, Study

# Width of each airport's delay buckets. Bounds the group size at two histogram rows per second.
TIME_BUCKET_SECONDS = 65_536

_SUM_COLUMNS = ("n_before", "total_before", "n_during", "total_during")
_RESAMPLE_SCHEMA = "origin string, resample bigint, " + ", ".join(
    f"{col} bigint" for col in _SUM_COLUMNS
)


def bootstrap_delay_change_intervals(
    flights_df: DataFrame,
    study: Study = DEFAULT_STUDY,
    num_resamples: int = 1000,
    min_flights: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return the change in mean departure delay and its 95% confidence interval per origin.

    Only origins with at least ``min_flights`` in both periods are included. Random seeds are
    derived from the data, so reruns and task retries produce the same interval.
    """
    phase = study.covid.phase("actual_departure")
    during = F.col("during")
    origin_window = Window.partitionBy("origin")
    min_phase_count = least(
        *(
            F.sum(F.col("count") * mask.cast("int")).over(origin_window)
            for mask in (during, ~during)
        )
    )
    delay_bucket = floor(F.col("delay_departure") / TIME_BUCKET_SECONDS + 0.5)
    histogram_df = (
        flights_df.dropna(subset=["origin", "delay_departure"])
        .where(phase != "after")
        .groupBy("origin", (phase == "during").alias("during"), "delay_departure")
        .count()
        .withColumn("smaller_side", min_phase_count)
        .where(F.col("smaller_side") >= min_flights)
        .withColumn("piece", xxhash64("origin", delay_bucket, lit(seed)))
    )

    # Resampling is expensive relative to its input size, so fix the partition count to prevent
    # coalescing.
    num_partitions = get_shuffle_partitions(flights_df.sparkSession)
    changes_df = (
        histogram_df.repartition(num_partitions, "origin", "piece")
        .groupBy("origin", "piece")
        .applyInArrow(_make_resampler(num_resamples), _RESAMPLE_SCHEMA)
        .groupBy("origin", "resample")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .withColumn("delay_change", _mean("during") - _mean("before"))
    )
    is_observed = F.col("resample") == 0
    bounds = percentile(when(~is_observed, F.col("delay_change")), [0.025, 0.975])
    return changes_df.groupBy("origin").agg(
        *(
            F.max(when(is_observed, F.col(name))).alias(name)
            for name in ("n_before", "n_during", "delay_change")
        ),
        bounds[0].alias("lower_bound"),
        bounds[1].alias("upper_bound"),
    )


def _make_resampler(num_resamples: int) -> Callable[[pa.Table], pa.Table]:
    """Build an Arrow UDF that computes a bucket's flight counts and delay totals per resample.

    Resample 0 is the observed data. The UDF is nested so that it is serialised by value and
    executors do not need this package installed.
    """

    def resample_bucket(bucket: pa.Table) -> pa.Table:
        rng = np.random.default_rng(bucket["piece"][0].as_py() % 2**64)
        sorted_bucket = bucket.sort_by(
            [("during", "ascending"), ("delay_departure", "ascending")]
        )
        sums = np.zeros((len(_SUM_COLUMNS), num_resamples + 1), dtype=np.int64)
        for batch in sorted_bucket.combine_chunks().to_batches(max_chunksize=1024):
            during, delays, counts = (
                np.array(batch[name].to_pylist())
                for name in ("during", "delay_departure", "count")
            )
            draws = rng.poisson(counts[:, None], (len(counts), num_resamples))
            terms = np.array([~during, ~during * delays, during, during * delays])
            sums += np.einsum("tc,cr->tr", terms, np.column_stack([counts, draws]))
        origins = pa.repeat(bucket["origin"][0], num_resamples + 1)
        return pa.table(
            [origins, np.arange(num_resamples + 1), *sums],
            ["origin", "resample", *_SUM_COLUMNS],
        )

    return resample_bucket


def _mean(phase: str) -> Column:
    return try_divide(f"total_{phase}", f"n_{phase}")
