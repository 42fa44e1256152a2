"""Publish the current archives and snapshots as plain files for tools that cannot read commits::

published/CODE_3y.csv
published/CODE_debiet_3y.csv
published/water_levels_7days_2026-04-15.csv
published/manifest.csv
"""

import uuid
from collections.abc import Callable, Iterator
from io import BufferedReader
from shutil import copyfileobj
from urllib.parse import urlparse

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit, regexp_replace, when

from riverstage.domain import LEVEL
from riverstage.jobs.backfill import FILE_KINDS
from riverstage.operators.merge import exclude_existing_keys
from riverstage.scratch import materialize, new_scratch_path
from riverstage.sources.csv_files import WRITE_OPTIONS, read_current_manifest
from riverstage.sources.files import HadoopFiles
from riverstage.sources.manifests import (
    FILE_KEY,
    PUBLISHED_MANIFEST_FILE,
    escape_path_segment,
    read_published_manifest,
)

SNAPSHOT_NAME = "water_levels_7days_%s.csv"


def published_folder(output: str) -> str:
    """Return the directory of published files under ``output``, readable by the archive loader."""
    return f"{output}/published"


def publish_archive(spark: SparkSession, output: str) -> DataFrame:
    """Incrementally update the published files and return the manifest of the non-empty ones.

    Only files written since the last run are copied, in parallel on the executors. Each file is
    published by an atomic rename and the manifest is written last, so it is safe to rerun after an
    interruption.
    """
    target_dir = published_folder(output)
    archives, snapshots = (
        read_current_manifest(spark, f"{output}/{subdir}").withColumn(
            "source", concat(lit(f"{subdir}/"), "path")
        )
        for subdir in ("archive", "snapshots")
    )
    renamed_snapshots = snapshots.withColumn(
        "file_name", format_string(SNAPSHOT_NAME, "file_name")
    )
    files = materialize(
        archives.unionByName(renamed_snapshots).withColumn("path", _published_name())
    )

    previous_manifest = read_published_manifest(spark, target_dir)
    manifest = files.filter(col("row_count") > 0)
    # If a rerun left a published snapshot empty, overwrite it to remove the stale readings.
    emptied_files = files.filter(col("row_count") == 0).join(
        previous_manifest, "path", "left_semi"
    )
    files_to_copy = exclude_existing_keys(
        manifest.unionByName(emptied_files), previous_manifest, ["source"]
    ).select("source", "path")
    files_to_copy.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).foreachPartition(_make_copy_task(HadoopFiles(spark).qualified(output)))

    parts_dir = new_scratch_path(spark, "manifest")
    header = ",".join(manifest.columns)
    manifest.orderBy(*FILE_KEY).write.options(**WRITE_OPTIONS).csv(
        parts_dir, header=False
    )
    HadoopFiles(spark).join_parts(
        parts_dir, f"{target_dir}/{PUBLISHED_MANIFEST_FILE}", start=f"{header}\n"
    )
    return manifest.drop("source")


def _published_name() -> Column:
    """Escape the file name so the file is neither hidden nor mistaken for another quantity."""
    dot_escaped = regexp_replace(escape_path_segment("file_name"), r"\A\.", "%2E")
    visible_name = regexp_replace(dot_escaped, r"\A_", "%5F")
    level_name = regexp_replace(visible_name, r"_(?=debiet_3y\.csv\z)", "%5F")
    return when(col("kind") == FILE_KINDS[LEVEL], level_name).otherwise(visible_name)


def _make_copy_task(output: str) -> Callable[[Iterator[Row]], None]:
    """Build a self-contained ``foreachPartition`` function, so executors don't need this package."""
    subdir = published_folder("")

    def copy_partition(files: Iterator[Row]) -> None:
        if urlparse(output).scheme == "file":
            filesystem = fs.LocalFileSystem()
            root = output.removeprefix("file:")
        else:
            filesystem, root = fs.FileSystem.from_uri(
                output.replace("s3a://", "s3://", 1)
            )
        filesystem.create_dir(f"{root}{subdir}")
        for source_dir, target_name in files:
            file_infos = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{source_dir}")
            )
            part_paths = sorted(
                info.path for info in file_infos if info.base_name.startswith("part-")
            )
            temp_path = f"{root}{subdir}/.unfinished-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as merged_file:
                for part_index, path in enumerate(part_paths):
                    with BufferedReader(filesystem.open_input_file(path)) as part_file:
                        if part_index:
                            part_file.readline()
                        copyfileobj(part_file, merged_file)
            filesystem.move(temp_path, f"{root}{subdir}/{target_name}")

    return copy_partition
