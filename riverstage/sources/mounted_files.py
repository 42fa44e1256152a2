"""Write large numbers of small text files to a directory mounted on every node.

Without its native library, Hadoop spawns a process for each local directory, file and checksum
file it creates, which takes far longer than writing a station's readings. To avoid that, tasks
write the files directly. The directory must be a new commit, whose marker publishes the files
atomically.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riverstage.sources.manifests import PATH_ESCAPE_PATTERN

# Spark's partition name for null or empty values.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_csv_parts(
    lines_df: DataFrame, directory: str, partition_col: str, header: str
) -> None:
    """Write the ``line`` column in ``partitionBy`` layout, with a header in every part file.

    Each task's rows must be sorted by ``partition_col``. A part file is renamed into place once
    complete, and a retried task uses the same name, so retries do not duplicate lines.
    """

    def iter_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str | None, str]]:
        for batch in batches:
            yield from zip(
                batch[partition_col].to_pylist(), batch["line"].to_pylist(), strict=True
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_name = f"part-{TaskContext.get().partitionId():09d}.csv"
        for value, rows in groupby(iter_rows(batches), itemgetter(0)):
            escaped = re.sub(
                PATH_ESCAPE_PATTERN,
                lambda m: f"%{ord(m[0]):02X}",
                value or HIVE_DEFAULT_PARTITION,
            )
            temp_path = Path(
                directory,
                f"{partition_col}={escaped}",
                f".unfinished-{uuid.uuid4().hex}",
            )
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("w", encoding="utf-8", newline="") as file:
                file.write(f"{header}\n")
                file.writelines(f"{line}\n" for _, line in rows)
            temp_path.replace(temp_path.with_name(part_name))
        return iter(())

    sink_df = lines_df.select(partition_col, "line").mapInArrow(
        write_partition, "line STRING"
    )
    sink_df.write.format("noop").mode("append").save()
