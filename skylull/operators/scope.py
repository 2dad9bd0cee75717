"""Filter flights to a study's scope: passenger aircraft from home airports to listed regions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skylull.functions.codes import is_route, extract_region
from skylull.study import DEFAULT_STUDY, Study


@dataclass(frozen=True)
class ScopeFilter:
    """Scope rules for flights with ``origin``, ``destination`` and ``typecode`` columns.

    Codes must match exactly, and a flight with a missing code is out of scope. Inclusion depends
    only on the lookup tables: domestic flights are included if the home region is listed.
    """

    regions: DataFrame
    aircraft: DataFrame
    study: Study = DEFAULT_STUDY

    def keep(self, flights: DataFrame) -> DataFrame:
        """Return the in-scope flights with their columns unchanged."""
        return self._join_lookups(flights, "left_semi")

    def describe(self, flights: DataFrame) -> DataFrame:
        """Return in-scope flights with destination ``country`` and aircraft type ``passengers``."""
        joined_df = self._join_lookups(flights, "inner")
        return joined_df.select(*flights.columns, "country", "passengers")

    def with_outcome(self, flights: DataFrame) -> DataFrame:
        """Add an ``outcome`` column with the first rule that excludes each flight, or 'kept'."""
        origin, destination, typecode = map(col, ("origin", "destination", "typecode"))
        outcome = (
            when(
                origin.isNull() | destination.isNull() | typecode.isNull(),
                "missing_code",
            )
            .when(~origin.startswith(self.study.origin_prefix), "foreign_origin")
            .when(origin.isin(*self.study.excluded_origins), "excluded_origin")
            .when(col("icao").isNull(), "unlisted_region")
            .when(~is_route(), "round_trip")
            .when(col("code").isNull(), "unknown_type")
            .when(col("passengers") >= self.study.min_seats, "kept")
            .otherwise("too_few_seats")
        )
        return (
            flights.join(
                self.regions, extract_region(destination) == col("icao"), "left"
            )
            .join(self.aircraft, typecode == col("code"), "left")
            .select(*flights.columns, outcome.alias("outcome"))
        )

    def _join_lookups(self, flights: DataFrame, how: str) -> DataFrame:
        origin = col("origin")
        passenger_types = self.aircraft.where(col("passengers") >= self.study.min_seats)
        return (
            flights.where(origin.startswith(self.study.origin_prefix))
            .where(~origin.isin(*self.study.excluded_origins) & is_route())
            .join(self.regions, extract_region("destination") == col("icao"), how)
            .join(passenger_types, col("typecode") == col("code"), how)
        )
