"""Read and write the JSON metadata file used to load a trained model in a later session."""

import json

from pyspark.sql import SparkSession

from riverstage.sources.files import HadoopFiles, escape_glob

MODEL_FILE = "model.json"


def require_no_existing_model(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as an absolute URI. Raise if it holds a model, as none is ever overwritten."""
    files = HadoopFiles(spark)
    if files.exists(f"{folder}/{MODEL_FILE}"):
        raise FileExistsError(f"{folder} already holds a model")
    return files.qualified(folder)


def write_model_file(spark: SparkSession, folder: str, metadata: dict) -> None:
    HadoopFiles(spark).write_text(
        f"{require_no_existing_model(spark, folder)}/{MODEL_FILE}", json.dumps(metadata)
    )


def read_model_file(spark: SparkSession, folder: str) -> dict:
    return json.loads(spark.read.text(escape_glob(f"{folder}/{MODEL_FILE}")).first()[0])
