"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riverstage.sources.files import HadoopFiles

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riverstage-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, so that the optimizer sees its actual size.

    The checkpoint made by ``materialize`` inherits the size estimate of its plan. Joins inflate
    that estimate, and iterative joins do so without bound.
    """
    return _write_and_read_back(new_scratch_path(df.sparkSession, "step"), df)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``df`` materialized as Parquet in a new directory, which is deleted on exit."""
    path = new_scratch_path(df.sparkSession, "step")
    table = _write_and_read_back(path, df)
    try:
        yield table
    finally:
        HadoopFiles(df.sparkSession).remove(path)


def _write_and_read_back(path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
