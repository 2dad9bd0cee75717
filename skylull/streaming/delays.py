"""Streaming job that incrementally updates mean delays from filed flights and their corrections."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, when, year

from skylull.operators.parsing import FILED_TIME_COLUMNS, parse_filed
from skylull.operators.reshaping import stack
from skylull.operators.versions import get_latest_versions, find_newer_versions
from skylull.session import run_concurrently
from skylull.sources.batches import IDS_PER_PARTITION, Batch, KeyedTable, Ranges
from skylull.sources.scratch import cached
from skylull.streaming.job import MergingJob
from skylull.study import DEFAULT_STUDY, Study

_GROUP_KEYS = ("origin", "is_during_covid", "year")
_GROUP_SCHEMA = "origin string, is_during_covid boolean, year int"
_DELAY_COLUMNS = ("delay_departure", "delay_destination", "total_delay")


class MeanDelays(MergingJob):
    """Maintain yearly mean delays per origin and COVID flag, using each flight's latest version.

    The report is stored as sums and counts. A correction retracts the previous version's values and
    adds its own, so only the groups affected by a batch are written.
    """

    reads = {"filed": ("flight_id", "adep", *FILED_TIME_COLUMNS, "source_path")}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        study: Study = DEFAULT_STUDY,
        partition_ids: int = IDS_PER_PARTITION,
    ) -> None:
        super().__init__(spark, folder)
        self._study = study
        self._flights = KeyedTable(
            self.batches,
            "flights",
            f"flight_id bigint, source_path string, {_GROUP_SCHEMA}, "
            + ", ".join(f"{delay} bigint" for delay in _DELAY_COLUMNS),
            key=["flight_id"],
            ranges=Ranges("flight_id", partition_ids),
        )
        self._totals = KeyedTable(
            self.batches,
            "totals",
            f"{_GROUP_SCHEMA}, flights bigint, "
            + ", ".join(
                f"{delay}_sum bigint, {delay}_count bigint" for delay in _DELAY_COLUMNS
            ),
            key=_GROUP_KEYS,
        )

    def read(self) -> DataFrame:
        means = [
            try_divide(f"{d}_sum", f"{d}_count").alias(f"avg_{d}")
            for d in _DELAY_COLUMNS
        ]
        return (
            self._totals.read()
            .where(col("flights") > 0)
            .select(*_GROUP_KEYS, "flights", *means)
        )

    def _updates(self, raw_filed: DataFrame) -> DataFrame:
        return parse_filed(raw_filed).select(
            "flight_id",
            "source_path",
            "origin",
            self._study.covid.contains("actual_departure").alias("is_during_covid"),
            year("actual_departure").alias("year"),
            "delay_departure",
            col("delay_arrival").alias("delay_destination"),
            (col("delay_departure") + col("delay_arrival")).alias("total_delay"),
        )

    def _merge(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(get_latest_versions(batch_df)) as latest, cached(
            self._newer(latest)
        ) as upserts:
            retractions = upserts.dropna(subset="replaced").selectExpr(
                "replaced.*", "-1 AS sign"
            )
            additions = upserts.drop("replaced").selectExpr("*", "1 AS sign")
            deltas = (
                stack([additions, retractions])
                .groupBy(*_GROUP_KEYS)
                .agg(*_signed_totals())
            )
            writes = [
                partial(self._flights.upsert, upserts, batch),
                partial(self._totals.add, deltas, batch),
            ]
            run_concurrently(self.spark, writes)

    def _newer(self, latest: DataFrame) -> DataFrame:
        return find_newer_versions(
            latest, self._flights.read(self._flights.ranges.touched_by(latest))
        )


def _signed_totals() -> list[Column]:
    sign = col("sign")
    totals = [F.sum(sign).alias("flights")]
    for delay in _DELAY_COLUMNS:
        totals.append(F.sum(sign * col(delay)).alias(f"{delay}_sum"))
        totals.append(F.sum(when(isnotnull(delay), sign)).alias(f"{delay}_count"))
    return totals
