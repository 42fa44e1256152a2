"""Readers and writers for CSV archives, snapshots and reports.

Spark writes each logical file as a directory of part files. Every part starts with the header,
and sorting the parts by name gives their order. Each run writes one commit (see
``riverstage.sources.commits``), then a new manifest in which its files replace those with the
same names.
"""

from collections.abc import Sequence
from functools import reduce
from posixpath import basename

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    date_add,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    struct,
    substring_index,
    to_csv,
    to_date,
    unix_date,
    when,
)

from riverstage.functions.columns import ColumnOrName, prevent_inlining
from riverstage.functions.times import day_start, add_seconds
from riverstage.ingest.archive import COMMON_SUFFIX, CSV_COLUMNS
from riverstage.operators.joins import join_lookup
from riverstage.operators.merge import exclude_existing_keys
from riverstage.scratch import materialize
from riverstage.sources import schemas
from riverstage.sources.commits import APPEND_MARKER, REPLACE_MARKER, CommitLog
from riverstage.sources.files import (
    HadoopFiles,
    limit_listing_parallelism,
    coalesce_small_file_scans,
)
from riverstage.sources.manifests import (
    FILE_KEY,
    MANIFEST_SCHEMA,
    PUBLISHED_MANIFEST_FILE,
    escape_path_segment,
    unescape_path_segment,
)
from riverstage.sources.mounted_files import write_csv_parts

# Use standard double-quote escaping, preserve whitespace, and write timestamps in UTC.
WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

CSV_HEADER = ",".join(CSV_COLUMNS)

# Subdirectory shared by all files in a commit that have no readings. Spark's readers skip it.
NO_READINGS_MARKER = "_no_readings"

# A snapshot's row IDs start at its epoch day multiplied by this value.
ROW_IDS_PER_SNAPSHOT = 10**13


def write_report(df: DataFrame, location: str, order_by: Sequence[ColumnOrName]) -> str:
    """Replace the report at ``location`` with ``df``, sorted, and return the commit directory."""
    with CommitLog(df.sparkSession, location).committing(REPLACE_MARKER) as commit:
        df.orderBy(*order_by).write.options(**WRITE_OPTIONS).csv(commit.folder)
    return commit.folder


def get_current_report_path(spark: SparkSession, location: str) -> str:
    """Return the directory of the current report at ``location``."""
    return CommitLog(spark, location).newest().folder


def read_report(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the current report at ``location``."""
    report_dir = get_current_report_path(spark, location)
    return spark.read.csv(report_dir, schema, header=True, escape='"', multiLine=True)


def format_reading_columns() -> list[Column]:
    """Return the raw reading columns as strings, aliased to their CSV names.

    Line breaks are replaced with spaces, since one record per line keeps large files splittable.
    """

    def replace_line_breaks(text: Column) -> Column:
        return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))

    return [
        replace_line_breaks(col(raw).cast("string")).alias(name)
        for name, raw in CSV_COLUMNS.items()
    ]


def write_readings(readings_df: DataFrame, location: str, files_df: DataFrame) -> None:
    """Write raw readings as one CSV file per ``file_name`` and upsert their manifest entries.

    The readings must be sorted by file across partitions, so that multiple tasks can write a large
    file. ``files_df`` has all manifest columns except ``path``. Exactly the files it lists are
    replaced, and those with a ``row_count`` of 0 become header-only files.
    """
    spark = readings_df.sparkSession
    records_df = readings_df.select(*format_reading_columns(), "file_name")
    partition_dir = concat(lit("file_name="), escape_path_segment("file_name"))
    with CommitLog(spark, location).committing(APPEND_MARKER) as commit:
        _write_partitioned_by_file(records_df, commit.folder)
        HadoopFiles(spark).write_text(
            f"{commit.folder}/{NO_READINGS_MARKER}/part-0.csv", f"{CSV_HEADER}\n"
        )
    subdir = when(col("row_count") > 0, partition_dir).otherwise(NO_READINGS_MARKER)
    written_df = files_df.withColumn(
        "path", concat(lit(f"{basename(commit.folder)}/"), subdir)
    )
    unchanged_df = exclude_existing_keys(
        read_current_manifest(spark, location), files_df, FILE_KEY
    )
    manifest_df = unchanged_df.unionByName(written_df, allowMissingColumns=True)
    write_report(manifest_df, f"{location}/manifest", FILE_KEY)


def read_current_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest that ``write_readings`` maintains at ``location``."""
    if CommitLog(spark, f"{location}/manifest").newest() is None:
        return schemas.empty_table(spark, MANIFEST_SCHEMA)
    return read_report(spark, f"{location}/manifest", MANIFEST_SCHEMA)


def read_archive_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all archive files in a directory as ``file_name``, ``line_no`` and ``line_text``.

    The directory may contain both plain files and files committed by ``write_readings``. A
    committed file takes precedence over a plain file with the same name.
    """
    return _assign_line_numbers(
        spark,
        _scan_plain_files(spark, directory) + _scan_committed_files(spark, directory),
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read polled readings from Parquet or from a directory of dated CSV snapshots.

    CSV snapshots only have a date, so ``polled_at`` is set to the last second of that day.
    """
    if path.endswith(".parquet"):
        return schemas.read_parquet(spark, path, schemas.POLLED_READINGS_SCHEMA)
    csv_schema = ", ".join(f"{raw} STRING" for raw in CSV_COLUMNS.values())
    record = prevent_inlining(from_csv("line_text", csv_schema, {"escape": '"'}))
    snapshot_date = to_date("file_name")
    readings_df = (
        _assign_line_numbers(spark, _scan_committed_files(spark, path))
        .filter(col("line_no") > 1)
        .withColumn("record", record)
        .select(
            (unix_date(snapshot_date) * ROW_IDS_PER_SNAPSHOT + col("line_no")).alias(
                "row_id"
            ),
            add_seconds(day_start(date_add(snapshot_date, 1)), -1).alias("polled_at"),
            "record.*",
        )
    )
    return schemas.conform(readings_df, schemas.POLLED_READINGS_SCHEMA)


def _write_partitioned_by_file(records_df: DataFrame, directory: str) -> None:
    """Write CSV parts partitioned by ``file_name``. They are byte-identical on any file system."""
    scheme, _, path = (
        HadoopFiles(records_df.sparkSession).qualified(directory).partition(":")
    )
    if scheme == "file":
        line = to_csv(struct(*CSV_COLUMNS), WRITE_OPTIONS)
        write_csv_parts(
            records_df.withColumn("line", line), path, "file_name", CSV_HEADER
        )
    else:
        records_df.write.options(**WRITE_OPTIONS).partitionBy("file_name").csv(
            directory
        )


def _scan_plain_files(spark: SparkSession, directory: str) -> list[DataFrame]:
    """Scan the plain archive files, if any. File names in a published directory are escaped."""
    fs = HadoopFiles(spark)
    pattern = f"{directory}/*{COMMON_SUFFIX}"
    if not fs.glob(pattern):
        return []
    file_name = unescape_path_segment(substring_index("path", "/", -1))
    if fs.exists(f"{directory}/{PUBLISHED_MANIFEST_FILE}"):
        file_name = unescape_path_segment(file_name)
    lines_df = _scan_lines(spark, spark.read, [pattern]).withColumn(
        "file_name", file_name
    )
    superseded_df = read_current_manifest(spark, directory).select("file_name")
    return [
        join_lookup(lines_df, superseded_df, ["file_name"], ["position"], "left_anti")
    ]


def _scan_committed_files(spark: SparkSession, location: str) -> list[DataFrame]:
    """Scan the non-empty files in the current manifest, if any, reading only their commits."""
    commit = regexp_extract("path", "commit=([^/]+)", 1).alias("commit")
    non_empty_df = read_current_manifest(spark, location).filter(col("row_count") > 0)
    current_df = non_empty_df.select(commit, "file_name")
    commit_ids = current_df.agg(collect_set("commit")).first()[0]
    if not commit_ids:
        return []
    reader = spark.read.schema("value STRING, commit STRING, file_name STRING")
    commit_dirs = [f"{location}/commit={commit_id}" for commit_id in commit_ids]
    lines_df = _scan_lines(spark, reader.option("basePath", location), commit_dirs)
    return [
        join_lookup(
            lines_df, current_df, current_df.columns, ["position"], "left_semi"
        ).drop("commit")
    ]


def _scan_lines(
    spark: SparkSession, reader: DataFrameReader, paths: list[str]
) -> DataFrame:
    """Read each ``line_text`` with its ``path``, input ``split`` and ``position`` in the split."""
    with limit_listing_parallelism(spark):
        text_df = reader.text(paths)
    return text_df.select(
        "*",
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
    ).withColumnRenamed("value", "line_text")


def _assign_line_numbers(spark: SparkSession, scans: list[DataFrame]) -> DataFrame:
    """Number the scanned lines from 1 within each file, keeping only the first part's header.

    Files are read in splits. Each line number is derived from the line's position in its split and
    the line counts of the preceding splits, which avoids sorting the lines.
    """
    if not scans:
        return schemas.empty_table(spark, schemas.ARCHIVE_LINES_SCHEMA)
    with coalesce_small_file_scans(spark):
        lines_df = materialize(reduce(DataFrame.unionByName, scans))
    offsets_df = materialize(_compute_split_offsets(lines_df))
    return (
        join_lookup(
            lines_df, offsets_df, ["file_name", "path", "split"], spread_by=["position"]
        )
        .filter(col("position") >= col("first_kept"))
        .select(
            "file_name",
            (col("lines_before") + col("position") - col("first_kept") + 1).alias(
                "line_no"
            ),
            "line_text",
        )
    )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's first retained position and the count of preceding lines in its file."""
    file_window = Window.partitionBy("file_name").orderBy("path", "split")
    has_duplicate_header = (col("split") == 0) & (row_number().over(file_window) > 1)
    line_count = col("last") - col("first_kept") + 1
    return (
        lines_df.groupBy("file_name", "path", "split")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .withColumn("first_kept", col("first") + has_duplicate_header.cast("int"))
        .withColumn("lines_before", F.sum(line_count).over(file_window) - line_count)
    )
