"""Parse the lines of archive CSV files into raw readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    concat,
    elt,
    from_csv,
    left,
    length,
    lit,
    nullifzero,
    size,
    split,
    struct,
    transform,
    when,
)

from riverstage.domain import DISCHARGE, FLOW_SPEED, LEVEL
from riverstage.functions.columns import prevent_inlining, case_when
from riverstage.operators.joins import join_lookup
from riverstage.scratch import materialize

# An archive file name is the station code followed by a quantity-specific suffix.
ARCHIVE_SUFFIXES = {
    DISCHARGE: "_debiet_3y.csv",
    FLOW_SPEED: "_stroomv_3y.csv",
    LEVEL: "_3y.csv",
}
COMMON_SUFFIX = ARCHIVE_SUFFIXES[LEVEL]

# Maps each CSV header name, in header order, to its raw-reading column.
# Files in the legacy layout have no ``grootheid`` column.
CSV_COLUMNS = {
    "station_code": "station_code",
    "timestamp": "ts_text",
    "value_cm": "value_cm",
    "grootheid": "grootheid",
    "proces_type": "proces_type",
    "hoedanigheid": "hoedanigheid",
    "quality_code": "quality_code",
    "status": "status",
}

# Sort columns that define the load order of lines.
LINE_ORDER = ("file_name", "line_no")


def archive_file_name(code_col: str, quantity: str) -> Column:
    """Build the archive file name for ``quantity`` from the station code in ``code_col``."""
    return concat(code_col, lit(ARCHIVE_SUFFIXES[quantity]))


def station_code_from_file_name() -> Column:
    """Extract the station code by stripping the longest matching suffix from ``file_name``."""
    file_name = col("file_name")
    suffixes = sorted(ARCHIVE_SUFFIXES.values(), key=len, reverse=True)
    return case_when(
        (file_name.endswith(suffix), left(file_name, length(file_name) - len(suffix)))
        for suffix in suffixes
    )


def filter_archive_files(lines: DataFrame) -> DataFrame:
    """Filter out lines from backups and other files without an archive suffix."""
    return lines.filter(col("file_name").endswith(COMMON_SUFFIX))


def parse_archive(lines: DataFrame, *, trust_station_cell: bool = False) -> DataFrame:
    """Parse each non-empty data line of an archive file into a raw reading with string fields.

    Fields are resolved by name from each file's header, so both layouts can be mixed without
    misaligning columns. Files without a ``grootheid`` column default to levels. Station codes in
    old files are unreliable, so the file name is used unless ``trust_station_cell`` is set.
    """
    lines = filter_archive_files(lines)
    headers = materialize(_parse_headers(lines))
    max_columns = headers.agg(F.max("_width")).first()[0] or 1
    csv_schema = ", ".join(f"cell_{index} STRING" for index in range(max_columns))
    record = from_csv("line_text", csv_schema, {"escape": '"'})
    cells = [col(f"_record.cell_{index}") for index in range(max_columns)]

    columns = {
        raw_name: elt(col("_places")[name], *cells)
        for name, raw_name in CSV_COLUMNS.items()
    }
    has_quantity_column = col("_places.grootheid").isNotNull()
    columns["grootheid"] = when(has_quantity_column, columns["grootheid"]).otherwise(
        LEVEL
    )
    if not trust_station_cell:
        columns["station_code"] = station_code_from_file_name()

    data_lines = lines.filter((col("line_no") > 1) & (col("line_text") != ""))
    return (
        join_lookup(
            data_lines, headers, ["file_name"], spread_by=["line_no"], how="left"
        )
        .withColumn("_record", prevent_inlining(record))
        .select(*LINE_ORDER, *[value.alias(name) for name, value in columns.items()])
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's column count and the 1-based index of known columns (null if absent)."""
    comma_outside_quotes = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'
    header_names = transform(
        split("line_text", comma_outside_quotes), lambda name: btrim(name, lit('"'))
    )
    positions = [
        nullifzero(array_position("_names", name)).cast("int").alias(name)
        for name in CSV_COLUMNS
    ]
    return (
        lines.filter(col("line_no") == 1)
        .select("file_name", header_names.alias("_names"))
        .select(
            "file_name",
            size("_names").alias("_width"),
            struct(*positions).alias("_places"),
        )
    )
