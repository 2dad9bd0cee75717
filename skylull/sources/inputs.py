"""Input paths and readers for a run's feeds and lookup tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skylull.operators.calendar import Calendar
from skylull.operators.parsing import parse_filed, parse_tracked
from skylull.operators.scope import ScopeFilter
from skylull.operators.versions import get_latest_versions
from skylull.session import prepare_session
from skylull.sources import feeds, lookups
from skylull.sources.csv_files import ARCHIVE_SCHEMA, CsvFiles
from skylull.study import DEFAULT_STUDY, Study


@dataclass(frozen=True)
class Inputs:
    """Parquet or CSV input paths for a run. A job only requires the paths it reads.

    Set ``multi_line`` if values in the feeds' CSV files may span multiple lines.
    """

    spark: SparkSession
    tracked_path: str | None = None
    filed_path: str | None = None
    regions_path: str | None = None
    aircraft_path: str | None = None
    lockdowns_path: str | None = None
    landing_path: str | None = None
    multi_line: bool = False

    def __post_init__(self) -> None:
        prepare_session(self.spark)

    @classmethod
    def in_folder(cls, spark: SparkSession, directory: str) -> "Inputs":
        """Create inputs for the six Parquet tables under their default names in ``directory``."""
        return cls(
            spark,
            tracked_path=f"{directory}/tracked_flights.parquet",
            filed_path=f"{directory}/filed_flights.parquet",
            regions_path=f"{directory}/icao_regions.parquet",
            aircraft_path=f"{directory}/aircraft_types.parquet",
            lockdowns_path=f"{directory}/lockdown_periods.parquet",
            landing_path=f"{directory}/landing_files.parquet",
        )

    def path_of(self, name: str) -> str:
        path = getattr(self, f"{name}_path")
        if path is None:
            raise ValueError(f"this job needs the path of its {name} input")
        return path

    def raw_tracked(self) -> DataFrame:
        return feeds.read_feed(
            self.spark, self.path_of("tracked"), feeds.TRACKED, self.multi_line
        )

    def raw_filed(self) -> DataFrame:
        return feeds.read_feed(
            self.spark, self.path_of("filed"), feeds.FILED, self.multi_line
        )

    def tracked(self) -> DataFrame:
        """Return all tracked flight records with parsed timestamps."""
        return parse_tracked(self.raw_tracked())

    def filed(self) -> DataFrame:
        """Return all filed flight versions with parsed timestamps and standard column names."""
        return parse_filed(self.raw_filed())

    def current_filed(self) -> DataFrame:
        """Return the most recently delivered version of each filed flight."""
        return get_latest_versions(self.filed())

    def regions(self) -> DataFrame:
        return lookups.read_regions(self.spark, self.path_of("regions"))

    def aircraft(self) -> DataFrame:
        return lookups.read_aircraft(self.spark, self.path_of("aircraft"))

    def scope(self, study: Study = DEFAULT_STUDY) -> ScopeFilter:
        return ScopeFilter(self.regions(), self.aircraft(), study)

    def lockdowns(self) -> Calendar:
        return lookups.read_calendar(self.spark, self.path_of("lockdowns"))

    def landing_files(self) -> CsvFiles:
        """Return the landing files from an archive table (a .parquet path) or a directory tree."""
        path = self.path_of("landing")
        if path.rstrip("/").endswith(".parquet"):
            return CsvFiles.archived(
                self.spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
            )
        return CsvFiles.under(self.spark, path)
