"""Readers for landed exports of the service's series and location catalogues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riverstage.operators.ranking import with_row_number
from riverstage.sources import schemas


def read_series_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the series catalogue from Parquet or from its CSV export.

    CSV columns are read as strings and matched by header name, ignoring order and case. All files
    in an export must have the same header; a mismatch fails instead of misaligning columns.
    """
    if path.endswith(".parquet"):
        return schemas.read_parquet(spark, path, schemas.SERIES_CATALOGUE_SCHEMA)
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    normalized_df = raw_df.toDF(*[name.lower() for name in raw_df.columns])
    return schemas.conform(normalized_df, schemas.SERIES_CATALOGUE_SCHEMA)


def read_location_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the location catalogue from Parquet or from JSON files (one page each, in path order)."""
    if path.endswith(".parquet"):
        return schemas.read_parquet(spark, path, schemas.LOCATION_PAGES_SCHEMA)
    files_df = spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("path"), col("value").alias("body")
    )
    return with_row_number(files_df, "page_no", ["path"]).select("page_no", "body")
