"""Column expressions for named periods, such as the COVID window and the lockdowns.

Columns are passed by name. There are three boundary modes:

* ``INSTANTS``: from 00:00:00 on the start date to 00:00:00 on the end date, inclusive. Adjacent
  periods therefore overlap at one timestamp. The study's reports use this mode.
* ``COVERED_DAYS``: from the start date (inclusive) to the end date (exclusive).
* ``WHOLE_DAYS``: from the start date through the entire end date.
"""

from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import expr

PHASES = ("before", "during", "after")


class BoundaryMode(Enum):
    INSTANTS = "{moment} BETWEEN timestamp({start}) AND timestamp({end})"
    COVERED_DAYS = "{moment} >= {start} AND {moment} < {end}"
    WHOLE_DAYS = "to_date({moment}) BETWEEN {start} AND {end}"

    def test(self, time_col: str, start: str, end: str) -> str:
        """Build a SQL predicate that checks whether ``time_col`` is between two date expressions."""
        return self.value.format(moment=f"`{time_col}`", start=start, end=end)


@dataclass(frozen=True)
class Period:
    name: str
    start: date
    end: date

    def contains(self, time_col: str) -> Column:
        """Check whether ``time_col`` is in the period using ``INSTANTS``; false if null."""
        return self._holds(BoundaryMode.INSTANTS, time_col)

    def contains_whole_days(self, time_col: str) -> Column:
        """Check whether ``time_col`` is in the period using ``WHOLE_DAYS``; false if null."""
        return self._holds(BoundaryMode.WHOLE_DAYS, time_col)

    def covers(self, date_col: str) -> Column:
        """Check whether ``date_col`` is in the period using ``COVERED_DAYS``; false if null."""
        return self._holds(BoundaryMode.COVERED_DAYS, date_col)

    def phase(self, time_col: str) -> Column:
        """Label ``time_col`` as 'before', 'during' or 'after' using ``INSTANTS``; null if null."""
        return expr(
            f"""CASE WHEN `{time_col}` < TIMESTAMP '{self.start} 00:00:00Z' THEN 'before'
                WHEN `{time_col}` <= TIMESTAMP '{self.end} 00:00:00Z' THEN 'during'
                WHEN `{time_col}` IS NOT NULL THEN 'after' END"""
        )

    def days_within(self, first_day: date, last_day: date) -> int:
        """Count the period's ``COVERED_DAYS`` from ``first_day`` to ``last_day``, inclusive."""
        end_ordinal = min(self.end.toordinal(), last_day.toordinal() + 1)
        return max(0, end_ordinal - max(self.start, first_day).toordinal())

    def _holds(self, mode: BoundaryMode, time_col: str) -> Column:
        start, end = (f"DATE '{day}'" for day in (self.start, self.end))
        return expr(f"({mode.test(time_col, start, end)}) IS TRUE")
