"""Manifests: CSV tables that list the current readings files and their paths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    format_string,
    lit,
    replace,
    split,
    transform,
    url_decode,
    when,
)

from riverstage.functions.columns import ColumnOrName
from riverstage.sources.files import HadoopFiles
from riverstage.sources.schemas import empty_table

# ``path`` is relative to the directory that the manifest describes.
MANIFEST_SCHEMA = """
    kind STRING, file_name STRING, station_code STRING, row_count BIGINT, last_request_id BIGINT,
    path STRING
"""
FILE_KEY = ("kind", "file_name")

# A published directory's manifest also records the committed source of each file.
PUBLISHED_MANIFEST_SCHEMA = f"{MANIFEST_SCHEMA}, source STRING"
PUBLISHED_MANIFEST_FILE = "manifest.csv"

# Characters that Spark escapes in partition directory names.
PATH_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def read_published_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read a published directory's manifest, or return an empty DataFrame if there is none."""
    path = f"{directory}/{PUBLISHED_MANIFEST_FILE}"
    if not HadoopFiles(spark).exists(path):
        return empty_table(spark, PUBLISHED_MANIFEST_SCHEMA)
    return spark.read.csv(
        path, PUBLISHED_MANIFEST_SCHEMA, header=True, escape='"', multiLine=True
    )


def escape_path_segment(name: ColumnOrName) -> Column:
    """Percent-encode the characters in a name that are not allowed in a path segment."""

    def escape_char(char: Column) -> Column:
        encoded = format_string("%%%02X", F.ascii(char))
        return when(char.rlike(PATH_ESCAPE_PATTERN), encoded).otherwise(char)

    return array_join(transform(split(name, ""), escape_char), "")


def unescape_path_segment(segment: Column) -> Column:
    """Decode a segment escaped by ``escape_path_segment`` or by URL path encoding."""
    return url_decode(replace(segment, lit("+"), lit("%2B")))
