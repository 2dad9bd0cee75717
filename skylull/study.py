"""Study configuration: the flights in scope and the date ranges to analyze."""

from dataclasses import dataclass
from datetime import date

from skylull.functions.periods import Period

# Dutch military and very small airfields, whose departures are not commercial traffic.
MINOR_AIRFIELDS = (
    "EHVK",
    "EHDB",
    "EHDP",
    "EHGR",
    "EHDS",
    "EHND",
    "EHMZ",
    "EHDR",
    "EHHV",
    "EHLW",
    "EHWO",
    "EHOW",
)
# Departure airports that each have a separate monthly report.
MAIN_AIRPORTS = ("EHAM", "EHEH", "EHRD")
# Destinations for which flight time from the hub is reported monthly.
HUB_DESTINATIONS = (
    "LFPG",
    "EGLL",
    "EIDW",
    "EKCH",
    "EDDM",
    "LEBL",
    "EDDF",
    "LEMD",
    "LIRF",
    "ESSA",
)


@dataclass(frozen=True)
class Study:
    """Study scope, dates and thresholds. The defaults cover Dutch passenger flights around COVID.

    ``duration_cap`` is the flight duration at or above which a track is considered invalid, and
    ``late_after`` is the delay above which a flight is late. Both are in seconds.
    """

    origin_prefix: str = "EH"
    excluded_origins: tuple[str, ...] = MINOR_AIRFIELDS
    min_seats: int = 20
    covid_start: date = date(2020, 1, 17)
    covid_end: date = date(2022, 5, 30)
    first_day: date = date(2019, 1, 1)
    last_day: date = date(2022, 11, 30)
    duration_cap: int = 64_800
    late_after: int = 900
    report_origins: tuple[str, ...] = MAIN_AIRPORTS
    hub: str = "EHAM"
    hub_destinations: tuple[str, ...] = HUB_DESTINATIONS

    def __post_init__(self) -> None:
        if self.covid_end < self.covid_start:
            raise ValueError("covid_end lies before covid_start")
        if self.last_day < self.first_day:
            raise ValueError("last_day lies before first_day")

    @property
    def covid(self) -> Period:
        return Period("covid", self.covid_start, self.covid_end)

    @property
    def hub_routes(self) -> list[tuple[str, str]]:
        return [(self.hub, destination) for destination in self.hub_destinations]

    @property
    def years(self) -> range:
        return range(self.first_day.year, self.last_day.year + 1)

    @property
    def month_count(self) -> int:
        return (
            12 * (len(self.years) - 1) + self.last_day.month - self.first_day.month + 1
        )

    @property
    def day_count(self) -> int:
        return (self.last_day - self.first_day).days + 1


DEFAULT_STUDY = Study()
