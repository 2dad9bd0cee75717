"""Sample tables extended with edge-case rows.

All added rows are synthetic, and their strings are deliberately malformed. Flights for a few
aircraft and airports cluster around period boundaries, midnights and thresholds, where errors are
most likely, and include ties, duplicates, corrections and nulls.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

ANCHOR_DATES = [
    datetime.fromisoformat(day)
    for day in (
        "1969-12-31",
        "2019-01-01",
        "2019-06-01",
        "2020-01-17",
        "2020-03-25",
        "2020-05-26",
        "2021-03-18",
        "2022-01-01",
        "2022-05-30",
        "2022-09-01",
        "2022-12-01",
    )
]
OFFSET_SECONDS = (
    0,
    0,
    1,
    900,
    901,
    1800,
    1801,
    2699,
    2700,
    3600,
    10800,
    10801,
    21600,
    21601,
    86400,
    86401,
)
DURATIONS = (-60, 0, 1, 900, 1800, 3600, 3600, 3600, 64799, 64800, 400 * 86400)
DELAYS = (-301, -300, -1, 0, 0, 900, 901, 1800)
AIRPORTS = (
    "EHAM",
    "EHAM",
    "EHAM",
    "EHAM",
    "EGLL",
    "EGLL",
    "EGLL",
    "EHRD",
    "LFPG",
    "EHVK",
    "KJFK",
    "eham",
    "EHAM ",
    'EG"L,',
    "EG\nL",
    "EGé\\",
    "",
    None,
)
TYPES = (
    "T020",
    "T020",
    "T020",
    "T020",
    "T020",
    "T019",
    "TNUL",
    " t020 ",
    "t020",
    "NONE",
    "",
    None,
)
AIRCRAFT = ("made-a", "made-a", "made-a", "made-b", "", None)
BAD_TIMES = (
    None,
    "",
    "now",
    "2020",
    "2020-03-25",
    "2020-03-25T00:00:00",
    "2020-03-25 00:00:00\n",
    "2021-02-29 10:00:00",
    "2020-03-25 24:00:00",
    "2020-03-25 00:00:00.1234567",
    "1-4-2020 10:00:00",
    "29-02-2021 10:00:00",
    " 01-04-2020 10:00:00",
    "01-04-+12020 10:00:00",
)
TRACKED_FILES = (
    "made/flightlist_20200301_20200331.csv",
    "made/flightlist_20220101_20220131.csv",
    "made/flightlist_20221301_20221331.csv",
    "made/by hand.csv",
)
FILED_FILES = (
    "made/Flights_2020_03.csv",
    "made/Flights_2021_04.csv",
    "made/Z.csv",
    "made/é.csv",
)

_HEADER = "origin,destination,typecode,firstseen,lastseen"
_LINE = "EHAM,EGLL,T020,2020-03-25 10:00:00,2020-03-25 12:00:00.5+01:00"
LANDING_FILES = {
    "landing/made/blank_start.csv": f"\ufeff\r\n\n{_HEADER}\r\n\r\n{_LINE}\r\n \r\n{_LINE}",
    "landing/made/header_again.csv": f"{_HEADER}\n{_LINE}\n{_HEADER}\n,,,,\n",
    "landing/made/capitals.csv": f"{_HEADER.upper()}\n{_LINE}\n{_LINE},surplus\nEHAM\n",
    "landing/made/twice.csv": f'"origin",{_HEADER},"a,""b"""\nEHRD ,{_LINE},"x,""y"","\n',
    "landing/made/quoted.csv": f'{_HEADER}\n"EH,AM","","""",n/a,\n',
    "landing/made/only_mark.csv": "\ufeff",
    "landing/made/only_blanks.csv": "\n\r\n",
    "landing/made/nothing.csv": "",
    "landing/made/upper.CSV": f"{_HEADER}\n{_LINE}\n",
    "landing/made/_SUCCESS.csv": f"{_HEADER}\n{_LINE}\n",
    "landing/a b+c%20=é/flightlist_20200301_20200331.csv": f"{_HEADER}\n{_LINE}\n",
    "landing/one_column/remarks.csv": 'remark\n""\nfine\n',
}


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    rng = Random(7)
    extra_rows = {
        "tracked_flights": _generate_tracked_rows(rng),
        "filed_flights": _generate_filed_rows(rng) + _long_delay_chain(),
        "landing_files": [
            {"file_path": path, "modified_at": ANCHOR_DATES[3], "body": body}
            for path, body in LANDING_FILES.items()
        ],
        "icao_regions": [
            {"icao": "ZY", "country": ' "Made"; up, '},
            {"icao": "ZX", "country": ""},
        ],
        "aircraft_types": [
            {"code": "T020", "model": 'Twenty; "two\nlines" \\', "passengers": 20},
            {"code": "T019", "model": "", "passengers": 19},
            {"code": "TNUL", "model": " ", "passengers": None},
            {"code": "#T", "model": None, "passengers": 0},
        ],
        "lockdown_periods": [
            {"lockdown_name": name, "start_date": start, "end_date": end}
            for name, start, end in (
                ("Same start, 'longer'", "25/03/2020", "01/06/2020"),
                ("One instant", "01/01/2022", "01/01/2022"),
                ("Backwards", "01/08/2021", "01/07/2021"),
                ("Past the end", "20/11/2022", "20/12/2022"),
                ("Never flown", "01/01/2030", "01/02/2030"),
            )
        ],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, output_dir / f"{name}.parquet")


def _random_timestamp(rng: Random) -> datetime:
    offset = sum(
        rng.choice((-1, 1)) * rng.choice(OFFSET_SECONDS)
        for _ in range(rng.randint(0, 2))
    )
    return rng.choice(ANCHOR_DATES) + timedelta(seconds=offset)


def _generate_tracked_rows(rng: Random) -> list[dict]:
    def to_raw_timestamp(timestamp: datetime) -> str | None:
        if rng.random() < 0.04:
            return rng.choice(BAD_TIMES)
        offset_minutes, tz_suffix = rng.choice(
            ((0, ""), (0, "+00:00"), (-210, "-03:30"), (120, "+02:00"))
        )
        fraction = rng.choice(("", "", "", "", ".5", ".000001", ".999999"))
        return f"{timestamp + timedelta(minutes=offset_minutes)}{fraction}{tz_suffix}"

    rows = []
    for _ in range(1500):
        start = _random_timestamp(rng)
        aircraft = rng.choice(AIRCRAFT)
        row = {
            "callsign": rng.choice(("MUP1", "MUP1 ", None)),
            "icao24": aircraft,
            "registration": aircraft,
            "typecode": rng.choice(TYPES),
            "origin": rng.choice(AIRPORTS),
            "destination": rng.choice(AIRPORTS),
            "firstseen": to_raw_timestamp(start),
            "lastseen": to_raw_timestamp(
                start + timedelta(seconds=rng.choice(DURATIONS))
            ),
        }
        num_copies = rng.choice((1, 1, 1, 2, 3))
        rows += [
            row | {"source_path": rng.choice(TRACKED_FILES)} for _ in range(num_copies)
        ]
    return rows


def _generate_filed_rows(rng: Random) -> list[dict]:
    latitudes = (52.3, 52.3, 51.5, 90.0, -52.3, 90.5, float("nan"), None)
    longitudes = (4.8, 4.8, -0.5, 180.0, -175.2, float("inf"), None)
    rows = []
    for flight_id in range(-5, 1200):
        for source_path in rng.sample(FILED_FILES, rng.choice((1, 1, 1, 2, 3))):
            departure = _random_timestamp(rng)
            arrival = departure + timedelta(seconds=rng.choice(DURATIONS))
            times = _filed_times(
                departure, arrival, rng.choice(DELAYS), rng.choice(DELAYS)
            )
            row = {
                "flight_id": flight_id,
                "source_path": source_path,
                "ac_type": rng.choice(TYPES),
                "ac_operator": rng.choice(("MUA", "MUB", "", None)),
                "ac_registration": rng.choice(AIRCRAFT),
                "icao_flight_type": rng.choice(("S", "N", "s", None)),
                "market_segment": rng.choice(("cargo", "Cargo", "unknown", None)),
                "actual_distance_nm": rng.choice(
                    (210.0, 340.5, 0.0, float("nan"), None)
                ),
            }
            for airport_col in ("adep", "ades"):
                row[airport_col] = rng.choice(AIRPORTS)
                row[f"{airport_col}_latitude"] = rng.choice(latitudes)
                row[f"{airport_col}_longitude"] = rng.choice(longitudes)
            for name, time in times.items():
                row[name] = rng.choice(BAD_TIMES) if rng.random() < 0.03 else time
            rows += [row] * rng.choice((1, 1, 1, 2))
    return rows


def _long_delay_chain() -> list[dict]:
    """Generate five days of consecutive delayed legs for one aircraft between two airports."""
    rows = []
    for leg in range(40):
        departure = datetime(2021, 8, 1) + timedelta(hours=3 * leg)
        rows.append(
            {
                "flight_id": 2000 - leg,
                "source_path": FILED_FILES[0],
                "ac_registration": "made-c",
                "adep": ("EHAM", "EGLL")[leg % 2],
                "ades": ("EGLL", "EHAM")[leg % 2],
                **_filed_times(departure, departure + timedelta(hours=1), 1000, 1000),
            }
        )
    return rows


def _filed_times(
    departure: datetime, arrival: datetime, departure_delay: int, arrival_delay: int
) -> dict[str, str]:
    times = {
        "filed_off_block_time": departure - timedelta(seconds=departure_delay),
        "filed_arrival_time": arrival - timedelta(seconds=arrival_delay),
        "actual_off_block_time": departure,
        "actual_arrival_time": arrival,
    }
    return {name: f"{time:%d-%m-%Y %H:%M:%S}" for name, time in times.items()}
