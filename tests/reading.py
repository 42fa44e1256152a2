"""Helpers for reading job CSV output without Spark's CSV reader."""

import csv
from pathlib import Path

from pyspark.sql import SparkSession

from riverstage.sources.csv_files import read_current_manifest, get_current_report_path
from tests.building import collect_rows


def records(folder: str) -> list[dict]:
    """Read all records from a directory of CSV part files."""
    parts = sorted(Path(folder.removeprefix("file:")).glob("part-*"))
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text("utf-8").splitlines())
    ]


def read_column_by_file(
    location: Path, column: str = "value_cm"
) -> dict[str, list[str]]:
    """Return one column from each readings file in the current manifest, keyed by file name."""
    files = collect_rows(
        read_current_manifest(SparkSession.active(), str(location)), "file_name", "path"
    )
    return {
        name: [row[column] for row in records(f"{location}/{path}")]
        for name, path in files
    }


def read_report_column(
    output_dir: Path | str, report_name: str, column: str
) -> list[str]:
    folder = get_current_report_path(
        SparkSession.active(), f"{output_dir}/reports/{report_name}"
    )
    return [row[column] for row in records(folder)]
