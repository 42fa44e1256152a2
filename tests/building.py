"""Build small test DataFrames from plain Python values, and collect results as Python values.

Timestamps are passed and returned as UTC strings like ``2024-01-31 12:00``, and decimals as floats.
All stations, readings and responses in the tests are synthetic.
"""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riverstage.sources import schemas

LEVEL_READING_DEFAULTS = {
    "grootheid": "WATHTE",
    "proces_type": "meting",
    "hoedanigheid": "NAP",
}


def make_arrow_table(schema: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts, or tuples in column order. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def cast_record(record: dict | tuple) -> dict:
        row = (
            record
            if isinstance(record, dict)
            else dict(zip(arrow_schema.names, record))
        )
        return {
            name: _to_arrow_value(value, arrow_schema.field(name).type)
            for name, value in row.items()
        }

    return pa.Table.from_pylist(
        [cast_record(record) for record in records], arrow_schema
    )


def table(schema: str, records: Iterable[dict | tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, records))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    records = df.select(*(columns or df.columns)).toArrow().to_pylist()
    rows = [
        tuple(_decimal_to_float(value) for value in record.values())
        for record in records
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def stations(*records: dict | str) -> DataFrame:
    """Build a stations DataFrame with ids 1, 2, ... A plain string is used as the station code."""
    dicts = [
        {"code": record} if isinstance(record, str) else record for record in records
    ]
    rows = [
        {"station_id": n, "name": station["code"], **station}
        for n, station in enumerate(dicts, 1)
    ]
    return table(schemas.STATIONS_SCHEMA, rows)


def registry(*entries: tuple | str) -> DataFrame:
    """Build a registry from ``(code, name, river)`` tuples or plain codes, numbered in order."""
    rows = [
        (entry, entry.title(), "Wend") if isinstance(entry, str) else entry
        for entry in entries
    ]
    return table(
        schemas.STATION_REGISTRY_SCHEMA,
        [(n, *entry) for n, entry in enumerate(rows, 1)],
    )


def make_fact(
    timestamp: str, value: float | None, station_id: int = 1, **overrides
) -> dict:
    """Build a fact record, by default a good-quality water level measurement."""
    key = {
        "station_id": station_id,
        "measured_at": timestamp,
        "date_id": int(timestamp[:10].replace("-", "")),
    }
    return {
        **LEVEL_READING_DEFAULTS,
        **key,
        "value_cm": value,
        "quality_code": 0,
        **overrides,
    }


def facts(*records: dict) -> DataFrame:
    return table(
        schemas.FACTS_SCHEMA,
        [{"id": n, **record} for n, record in enumerate(records, 1)],
    )


def make_polled_reading(
    timestamp: str, value: float | None, code: str = "a", **overrides
) -> dict:
    """Build a polled water level reading without ``row_id`` and ``polled_at``."""
    return {
        **LEVEL_READING_DEFAULTS,
        "station_code": code,
        "ts_text": to_iso_timestamp(timestamp),
        "value_cm": value,
        **overrides,
    }


def to_iso_timestamp(timestamp: str) -> str:
    return datetime.fromisoformat(timestamp).isoformat(timespec="milliseconds") + "Z"


def series(
    *points: tuple[str, float | None], datum: str = "NAP", process: str = "meting"
) -> dict:
    """Build one series of a response body from ``(timestamp, value)`` points."""
    return {
        "AquoMetadata": {"ProcesType": process, "Hoedanigheid": {"Code": datum}},
        "MetingenLijst": [
            {
                "Tijdstip": to_iso_timestamp(timestamp),
                "Meetwaarde": {"Waarde_Numeriek": value},
                "WaarnemingMetadata": {
                    "Kwaliteitswaardecode": "00",
                    "Statuswaarde": "checked",
                },
            }
            for timestamp, value in points
        ],
    }


def make_response_body(*all_series: dict) -> str:
    return json.dumps({"WaarnemingenLijst": all_series})


def make_response(code: str, *all_series: dict, year: int = 2024, **overrides) -> dict:
    """Build an API response record, by default a successful one-year water level backfill."""
    return {
        "run_kind": "backfill",
        "station_code": code,
        "grootheid": "WATHTE",
        "period_start": f"{year}-01-01",
        "period_end": f"{year}-12-31 23:59:59",
        "fetched_at": "2026-04-10",
        "http_status": 200,
        "body": make_response_body(*all_series),
        **overrides,
    }


def responses(*records: dict) -> DataFrame:
    """Build an API responses DataFrame with request ids 1, 2, ..."""
    return table(
        schemas.RESPONSES_SCHEMA,
        [{"request_id": n, **record} for n, record in enumerate(records, 1)],
    )


def _to_arrow_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value)).replace(tzinfo=UTC)
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    return Decimal(str(value)) if pa.types.is_decimal(data_type) else value


def _decimal_to_float(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S").removesuffix(":00")
    if isinstance(value, date):
        return value.isoformat()
    return float(value) if isinstance(value, Decimal) else value
