"""Run pipeline stages with Parquet checkpoints, so that an interrupted run can resume."""

import hashlib
import logging
import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from riverstage.sources.files import HadoopFiles, escape_glob

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
SUCCESS_MARKER = "_FINISHED"


def run_stages(
    stages: Sequence[Stage], docs: DataFrame, data_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Apply the stages to ``docs``, resuming after the last completed stage in ``checkpoint_dir``.

    Each stage attempt writes a new subdirectory, which is committed by a success marker. A
    checkpoint written by this call is deleted as soon as the next one is committed, so the call
    stores at most two copies of the corpus. The final output and anything left by earlier calls are
    retained.
    """
    spark = docs.sparkSession
    num_completed = 0
    previous_path = None
    files = HadoopFiles(spark)
    prefixes = [
        f"{checkpoint_dir}/{stage_no}-{name}-"
        for stage_no, (name, _) in enumerate(stages, 1)
    ]
    for stage_no in range(len(stages), 0, -1):
        if markers := files.glob(
            f"{escape_glob(prefixes[stage_no - 1])}*/{SUCCESS_MARKER}"
        ):
            docs = _read(spark, posixpath.dirname(markers[0]))
            num_completed = stage_no
            logger.info(
                "%d of %d stages are finished in %s",
                num_completed,
                len(stages),
                checkpoint_dir,
            )
            break

    for (name, stage), prefix in zip(
        stages[num_completed:], prefixes[num_completed:], strict=True
    ):
        output_path = f"{prefix}{uuid.uuid4().hex}"
        stage(spark, docs, data_dir).write.parquet(output_path)
        files.write_text(f"{output_path}/{SUCCESS_MARKER}", "")
        logger.info("%s is finished in %s", name, output_path)
        if previous_path:
            files.remove(previous_path)
        docs = _read(spark, output_path)
        previous_path = output_path
    return docs


def fingerprint_input_files(*tables: DataFrame) -> str:
    """Return a hash that changes when a source file of these tables is added, removed or rewritten."""
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    checksums = [
        table.select(xxhash64(*metadata_columns).alias("file"))
        .distinct()
        .agg(bit_xor("file"))
        .first()
        for table in tables
    ]
    return hashlib.sha256(str([row[0] for row in checksums]).encode()).hexdigest()[:16]


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(escape_glob(path))
