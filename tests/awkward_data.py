"""Generate a synthetic data folder with as many edge cases as the table schemas allow.

Values are drawn from small domains, so ties, duplicate keys and collisions are frequent. Text is
deliberately malformed or unusual: truncated JSON, stray quotes, blanks and non-ASCII characters.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from riverstage.domain import THRESHOLDS
from riverstage.sources import schemas
from tests.building import make_arrow_table

STATION_CODES = [
    "a",
    "A",
    "w.boven",
    "w.beneden",
    "é 1+1=2/%",
    'q"x,y',
    "z_debiet",
    "𝔘",
    "￮",
    "idle",
]
CODES_WITH_UNKNOWNS = [*STATION_CODES[:-1], "a", "a", "a", "stranger", "a "]
STATION_NAMES = [
    "Twin",
    "Twin",
    "",
    " ",
    None,
    'Quay "North", \\',
    "Ëiland",
    "𝔘ferweg",
    "￮weg",
]
RIVERS = ["Wend", "Wend", "wend", "", None, "Unknown"]
LEVELS = [None, -0.25, -0.3, 0, 99.95, 100, 100, 100.001, 130.5, 160, 99999]
RAW_VALUES = [
    None,
    -0.0005,
    1e-5,
    100.0,
    100.0005,
    130.5,
    999998.9996,
    999999.0,
    999999999.0,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30T00:00:00.000Z",
    "2024-01-01T00:00:00.000",
    "2024-01-01",
    "soon",
]
QUALITY_CODES = [None, "00", "00", "25.0", "2.5", "x", "70000"]
STATUSES = [None, "checked", " padded ", 'said "ok", by hand']

DAYS = [
    "2022-12-31",
    "2023-01-01",
    "2023-01-02",
    "2024-10-31",
    "2024-12-31",
    "2026-03-31",
]
POLL_TIMES = [datetime(2026, 3, 27, 6) + timedelta(days=3 * n) for n in range(3)]

CSV_HEADER = "station_code,timestamp,value_cm,grootheid,proces_type,hoedanigheid,quality_code,status"

TABLE_SCHEMAS = {
    "fact_measurements": schemas.FACTS_SCHEMA,
    "dim_station": schemas.STATIONS_SCHEMA,
    "api_responses": schemas.RESPONSES_SCHEMA,
    "archive_lines": schemas.ARCHIVE_LINES_SCHEMA,
    "polled_readings": schemas.POLLED_READINGS_SCHEMA,
    "station_registry": schemas.STATION_REGISTRY_SCHEMA,
    "threshold_registry": schemas.THRESHOLD_REGISTRY_SCHEMA,
    "alarm_levels": schemas.ALARM_LEVELS_SCHEMA,
    "station_links": schemas.STATION_LINKS_SCHEMA,
    "series_catalogue": schemas.SERIES_CATALOGUE_SCHEMA,
    "location_pages": schemas.LOCATION_PAGES_SCHEMA,
    "search_terms": schemas.SEARCH_TERMS_SCHEMA,
}


def write_edge_case_tables(folder: Path, seed: int) -> None:
    generator = EdgeCaseGenerator(seed)
    for name, schema in TABLE_SCHEMAS.items():
        records = list(getattr(generator, name)())
        generator.shuffle(records)
        pq.write_table(make_arrow_table(schema, records), folder / f"{name}.parquet")


def write_empty_tables(folder: Path) -> None:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), folder / f"{name}.parquet")


class EdgeCaseGenerator(random.Random):
    """Random record generator with one method per table, named after that table."""

    def fact_measurements(self):
        for n in range(6000):
            measured_at = self.instant()
            yield (
                3 * n,
                self.choice([1, 1, 1, 1, 2, 3, 3, 4, 4, 5, 6, 7, 8, 9, 77]),
                int(f"{measured_at:%Y%m%d}") if n % 50 else 20230230,
                measured_at,
                self.choice(LEVELS),
                self.quantity(),
                self.choice(["meting", "meting", "meting", "verwachting", "other"]),
                self.choice(["NAP", None]),
                self.choice([0, 0, 0, 25, None]),
                self.choice(STATUSES),
            )

    def dim_station(self):
        coordinates = [
            (89.99, 0),
            (89.99, 180),
            (0, 179.99),
            (0, -179.99),
            (0, -179.99),
            (None, 1),
        ]
        for station_id, code in enumerate(STATION_CODES, 1):
            labels = (
                self.choice(STATION_NAMES),
                self.choice(RIVERS),
                self.choice(["North", None]),
            )
            yield station_id, code, *labels, *self.thresholds(), *self.choice(
                coordinates
            )

    def api_responses(self):
        for request_id in range(300):
            run_kind = self.choice(["backfill", "backfill", "poll", "probe"])
            if run_kind == "backfill":
                year = self.choice([2023, 2024, 2026])
                period = f"{year}-01-01", f"{year}-12-31 23:59:59"
            else:
                end = self.choice(POLL_TIMES) + timedelta(hours=self.choice([0, 17]))
                period = end - timedelta(days=7), end
            status = self.choice([200] * 6 + [204, 399, 400, None])
            body = self.document("WaarnemingenLijst", self.series)
            request = (
                request_id,
                run_kind,
                self.choice(CODES_WITH_UNKNOWNS),
                self.quantity(),
                *period,
            )
            yield *request, "2026-04-10", status, body

    def archive_lines(self):
        columns = CSV_HEADER.split(",")
        headers = [columns, columns[:3] + columns[4:], ["extra", *reversed(columns)]]
        for code in sorted(set(CODES_WITH_UNKNOWNS)):
            for suffix in self.sample(
                ["_3y.csv", "_stroomv_3y.csv", "_3y.CSV", "_3y.csv.bak"], 3
            ):
                header = self.choice(headers)
                yield code + suffix, 1, ",".join(header)
                for line_no in range(2, self.choice([2, 80, 80])):
                    yield code + suffix, line_no, self.csv_line(header)

    def polled_readings(self):
        for row_id in range(4500):
            polled_at = POLL_TIMES[row_id // 1500]
            lag_minutes = self.choice([-1, 0, 0, 30, 60, 121]) + 60 * self.choice(
                [0, 72, 144, 192]
            )
            measured_at = (
                self.instant()
                if self.random() < 0.1
                else polled_at - timedelta(minutes=lag_minutes)
            )
            value = self.choice([*RAW_VALUES, float("nan")])
            labels = self.quantity(), self.process(), self.datum()
            reading = (
                self.choice(CODES_WITH_UNKNOWNS),
                self.time_text(measured_at),
                value,
                *labels,
            )
            yield row_id, polled_at, *reading, self.choice(QUALITY_CODES), self.choice(
                STATUSES
            )

    def station_registry(self):
        for entry_no in range(40):
            code = self.choice([*CODES_WITH_UNKNOWNS, "new", "newer", "", None])
            yield 2 * entry_no, code, self.choice(STATION_NAMES), self.choice(
                RIVERS
            ), None, "note"

    def threshold_registry(self):
        for code in self.sample([*STATION_CODES, "stranger"], 8):
            yield code, None, *self.thresholds()

    def alarm_levels(self):
        for _ in range(40):
            alarm = self.choice(["yellow", "yellow", "orange", "red", "purple"])
            season = self.choice([None, None, "winter", "summer"])
            yield self.choice(CODES_WITH_UNKNOWNS), alarm, season, self.choice(
                [None, 0, 100, 130.5]
            )

    def station_links(self):
        for _ in range(14):
            yield self.choice(CODES_WITH_UNKNOWNS), self.choice(CODES_WITH_UNKNOWNS)

    def series_catalogue(self):
        for _ in range(120):
            quantity = self.choice(["WATHTE", "WATHTE", "Q", "q", "STROOMV", None])
            last_timestamp = self.choice(
                [None, "2025-01-01T00:00:00.000+01:00", "01-01-2026", "1999"]
            )
            code = self.choice([*CODES_WITH_UNKNOWNS, None])
            yield code, self.choice(
                STATION_NAMES
            ), quantity, "OW", None, "1", last_timestamp

    def location_pages(self):
        for page_no in range(20):
            yield page_no, self.document("LocatieLijst", self.location)

    def search_terms(self):
        return [
            (term,)
            for term in ["twin", "twin", "Twin", "", "%", "_", ".", "ëi", "\\", "none"]
        ]

    def instant(self) -> datetime:
        seconds = 3600 * self.randrange(24) + self.choice([0, 0, 0, 600, 1201])
        return datetime.fromisoformat(self.choice(DAYS)) + timedelta(seconds=seconds)

    def time_text(self, timestamp: datetime) -> str | None:
        if self.random() < 0.1:
            return self.choice(INVALID_TIMESTAMPS)
        offset = timedelta(hours=self.choice([0, 1, -9.5]))
        local_time = (timestamp + offset).replace(tzinfo=timezone(offset))
        return local_time.isoformat(timespec="milliseconds").replace("+00:00", "Z")

    def quantity(self) -> str:
        return self.choice(["WATHTE"] * 5 + ["Q", "Q", "STROOMV"])

    def process(self) -> str | None:
        return self.choice(["meting"] * 4 + ["verwachting", "verwachting", "", None])

    def datum(self) -> str | None:
        return self.choice(["NAP"] * 4 + ["NVT", "NVT", "TAW", "TAW", None])

    def thresholds(self) -> list[float | None]:
        return [self.choice([None, -0.3, 0, 100, 100, 160]) for _ in THRESHOLDS]

    def patchy(self, **fields) -> dict:
        """Return the fields as a dict, with some randomly dropped or set to null."""
        present_fields = {
            name: value for name, value in fields.items() if self.random() > 0.05
        }
        return {
            name: value if self.random() > 0.05 else None
            for name, value in present_fields.items()
        }

    def series(self) -> dict:
        metadata = self.patchy(
            ProcesType=self.process(),
            Grootheid={"Code": "X"},
            Hoedanigheid={"Code": self.datum()},
        )
        points = [self.point() for _ in range(self.choice([0, 3, 12]))]
        return self.patchy(AquoMetadata=metadata, MetingenLijst=points)

    def point(self) -> dict:
        quality = self.choice(QUALITY_CODES)
        status = self.choice([*STATUSES, "two\nlines"])
        return self.patchy(
            Tijdstip=self.time_text(self.instant()),
            Meetwaarde={"Waarde_Numeriek": self.choice([*RAW_VALUES, 7])},
            WaarnemingMetadata={
                "Kwaliteitswaardecode": quality,
                "Statuswaarde": status,
            },
        )

    def location(self) -> dict:
        lat, lon = (
            self.choice([0, 51.0000005, -4.0000005, 12.3456789]) for _ in range(2)
        )
        code = self.choice([*CODES_WITH_UNKNOWNS, "new", ""])
        return self.patchy(Code=code, Naam=self.choice(STATION_NAMES), Lat=lat, Lon=lon)

    def document(self, key: str, make_item) -> str | None:
        payload = self.patchy(
            Extra=[1], **{key: [make_item() for _ in range(self.randrange(5))]}
        )
        text = json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed = [
            None,
            "",
            "null",
            text[:-1],
            text[:-9],
            text + "x",
            f"[{text}]",
            "<html></html>",
        ]
        return text if self.random() < 0.8 else self.choice(malformed)

    def csv_line(self, header: list[str]) -> str:
        values = {
            "timestamp": self.time_text(self.instant()),
            "value_cm": self.choice([*RAW_VALUES, "NaN", "--"]),
            "grootheid": self.choice([self.quantity()] * 9 + [None]),
            "proces_type": self.process(),
            "hoedanigheid": self.datum(),
            "quality_code": self.choice(QUALITY_CODES),
            "status": self.choice(STATUSES),
        }
        texts = [
            "" if values.get(name) is None else str(values[name]) for name in header
        ]
        cells = [
            (
                '"' + text.replace('"', '""') + '"'
                if "," in text or self.random() < 0.1
                else text
            )
            for text in texts
        ]
        malformed = [[], [" "], cells[:3], [*cells, "more"], header]
        return ",".join(self.choice([cells] * 12 + malformed))
