"""A calendar of named periods, such as lockdowns, used to label flights."""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, replace
from datetime import date
from heapq import heappop, heappush
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
)

from skylull.functions.periods import Period, BoundaryMode
from skylull.sources.scratch import broadcast_if_few_rows
from skylull.sources.tables import literal_table

_PERIOD_SCHEMA = "number int, name string, start date, end date, days_before int"


class Calendar:
    """A sorted collection of periods that may overlap.

    Periods are matched to flights with an equi-join on the date, then filtered by their exact
    bounds. The query plan is therefore the same for any number of periods and supports streaming.
    """

    def __init__(self, periods: Iterable[Period]) -> None:
        self._periods = sorted(periods, key=lambda period: (period.start, period.name))

    def __iter__(self) -> Iterator[Period]:
        return iter(self._periods)

    def __len__(self) -> int:
        return len(self._periods)

    def merged(self) -> "Calendar":
        """Merge periods that overlap or share a boundary, covering the same instants and days."""
        spans: list[Period] = []
        for period in self:
            if spans and period.start <= spans[-1].end:
                spans[-1] = replace(spans[-1], end=max(spans[-1].end, period.end))
            elif period.start <= period.end:
                spans.append(period)
        return Calendar(spans)

    def latest(self) -> "Calendar":
        """Resolve overlaps by assigning each whole day to the latest-starting period containing it.

        Ties on start date are broken by the name that sorts last.
        """
        ends = [period.end.toordinal() for period in self]
        starts = [period.start.toordinal() for period in self]
        segments, active_heap, next_idx = [], [], 0
        for start, stop in pairwise(sorted({*starts, *(end + 1 for end in ends)})):
            while next_idx < len(self) and starts[next_idx] <= start:
                heappush(active_heap, -next_idx)
                next_idx += 1
            while active_heap and ends[-active_heap[0]] < start:
                heappop(active_heap)
            if active_heap:
                bounds = map(date.fromordinal, (start, stop - 1))
                segments.append(Period(self._periods[-active_heap[0]].name, *bounds))
        return Calendar(segments)

    def as_array(self) -> Column:
        """Return all periods as an array of the same structs that ``join`` adds."""
        periods_json = json.dumps(self._records(), default=str)
        return from_json(lit(periods_json), f"array<struct<{_PERIOD_SCHEMA}>>")

    def days(self, spark: SparkSession) -> DataFrame:
        """Explode each period into one ``period, period_day`` row per day, end date included."""
        periods_df = literal_table(
            spark, [row.values() for row in self._records()], _PERIOD_SCHEMA
        )
        return periods_df.where("start <= end").selectExpr(
            "struct(*) AS period", "explode(sequence(start, end)) AS period_day"
        )

    def join(
        self,
        df: DataFrame,
        time_col: str,
        mode: BoundaryMode = BoundaryMode.INSTANTS,
        how: str = "left",
    ) -> DataFrame:
        """Join each row to every ``period`` that contains its ``time_col`` value."""
        day_count = sum(max((period.end - period.start).days + 1, 0) for period in self)
        days_df = broadcast_if_few_rows(self.days(df.sparkSession), day_count)
        in_period = mode.test(time_col, "period.start", "period.end")
        join_condition = expr(f"to_date(`{time_col}`) = period_day AND {in_period}")
        return df.join(days_df, join_condition, how).drop("period_day")

    def flag(
        self,
        df: DataFrame,
        output_col: str,
        time_col: str,
        mode: BoundaryMode = BoundaryMode.INSTANTS,
    ) -> DataFrame:
        """Add ``output_col``, true if any period contains ``time_col``. Null times give false."""
        joined_df = self.merged().join(df, time_col, mode)
        return joined_df.withColumn(output_col, isnotnull("period")).drop("period")

    def count_covered_days(
        self, df: DataFrame, output_col: str, start_col: str, end_col: str
    ) -> DataFrame:
        """Add ``output_col``, counting covered days from ``start_col`` to ``end_col`` inclusive."""
        merged = self.merged()
        if not merged:
            return df.withColumn(output_col, lit(0))
        counts_df = merged._with_days_before(df, col(start_col), "before_first")
        counts_df = merged._with_days_before(
            counts_df, date_add(end_col, 1), "through_last"
        )
        covered_days = col("through_last") - col("before_first")
        return counts_df.select(*df.columns, covered_days.alias(output_col))

    def _with_days_before(
        self, df: DataFrame, day: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative count of covered days before ``day``. Requires disjoint periods."""
        min_date = self._periods[0].start
        max_date = self._periods[-1].end
        stops = [
            *(period.start.toordinal() for period in self._periods[1:]),
            max_date.toordinal() + 1,
        ]
        period_rows = [
            (*row.values(), date.fromordinal(stop - 1))
            for row, stop in zip(self._records(), stops)
        ]
        totals_df = (
            literal_table(df.sparkSession, period_rows, f"{_PERIOD_SCHEMA}, until date")
            .withColumn("total_day", explode(sequence("start", "until")))
            .selectExpr(
                "total_day",
                f"days_before + datediff(least(total_day, end), start) {output_col}",
            )
        )
        clamped_day = greatest(least(day, lit(max_date)), lit(min_date))
        totals_df = broadcast_if_few_rows(totals_df, (max_date - min_date).days + 1)
        return df.join(totals_df, clamped_day == col("total_day"), "left").drop(
            "total_day"
        )

    def _records(self) -> list[dict]:
        cumulative_days = accumulate(
            ((period.end - period.start).days for period in self), initial=0
        )
        return [
            {"number": index, **asdict(period), "days_before": days}
            for index, (period, days) in enumerate(zip(self, cumulative_days))
        ]
