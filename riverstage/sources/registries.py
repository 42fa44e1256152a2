"""Readers for manually maintained registries, stored as YAML, JSON or Parquet.

A registry may span multiple documents in a directory, which are processed in path order.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, posexplode, udf

from riverstage.operators.dedup import last_per_key
from riverstage.operators.ranking import with_row_number
from riverstage.sources import schemas

STATION_DOCUMENT_SCHEMA = """
    stations ARRAY<STRUCT<code: STRING, name: STRING, river: STRING, region: STRING, notes: STRING>>
"""
THRESHOLD_DOCUMENT_SCHEMA = (
    f"thresholds MAP<STRING, STRUCT<naam STRING, {schemas.THRESHOLD_FIELDS}>>"
)


def read_station_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries of the ``stations`` list, numbered from 1. A missing list yields no rows."""
    if path.endswith(".parquet"):
        return schemas.read_parquet(spark, path, schemas.STATION_REGISTRY_SCHEMA)
    entries_df = _read_documents(spark, path, STATION_DOCUMENT_SCHEMA).select(
        "path", posexplode("document.stations").alias("position", "entry")
    )
    return with_row_number(entries_df, "entry_no", ["path", "position"]).select(
        "entry_no", "entry.*"
    )


def read_threshold_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``thresholds`` map as one row per code. Later documents override earlier ones."""
    if path.endswith(".parquet"):
        return schemas.read_parquet(spark, path, schemas.THRESHOLD_REGISTRY_SCHEMA)
    entries_df = _read_documents(spark, path, THRESHOLD_DOCUMENT_SCHEMA).select(
        "path", explode("document.thresholds").alias("code", "levels")
    )
    return last_per_key(entries_df, ["code"], ["path"]).select("code", "levels.*")


def _read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parse each file using ``schema``. These files are edited by hand, so errors fail the job."""

    @udf("string", useArrow=True)
    def yaml_to_json(text: str) -> str:
        import yaml

        return json.dumps(yaml.safe_load(text) or {}, default=str)

    files_df = spark.read.text(path, wholetext=True)
    document = from_json(yaml_to_json("value"), schema, {"mode": "FAILFAST"})
    return files_df.select(
        col("_metadata.file_path").alias("path"), document.alias("document")
    )
