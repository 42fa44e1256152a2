"""File system operations that Spark's readers and writers do not provide.

They use Hadoop's ``FileSystem`` API, so they work on any storage that Spark can read and write.
"""

import re
import uuid
from contextlib import AbstractContextManager, closing

from pyspark.sql import SparkSession

from riverstage.session import session_settings

COPY_BUFFER_BYTES = 1 << 20
SMALL_FILE_COST_BYTES = 16 << 10
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the number of tasks used to list many paths.

    Spark defaults to one task per path, whose overhead exceeds the cost of the listing itself.
    """
    max_tasks = 4 * spark.sparkContext.defaultParallelism
    return session_settings(spark, {LISTING_PARALLELISM: str(max_tasks)})


def coalesce_small_file_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pack more small files into each scan task.

    By default, Spark starts a task for every 32 files, however small they are.
    """
    settings = {
        "spark.sql.files.openCostInBytes": str(SMALL_FILE_COST_BYTES),
        # Use several tasks per core to balance the load when file sizes are skewed.
        "spark.sql.files.minPartitionNum": str(
            3 * spark.sparkContext.defaultParallelism
        ),
    }
    return session_settings(spark, settings)


class HadoopFiles:
    """File system client that uses a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._java = spark.sparkContext._jvm
        self._hadoop = self._java.org.apache.hadoop.fs
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, location: str):
        path = self._hadoop.Path(location)
        return path.getFileSystem(self._configuration), path

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def qualified(self, location: str) -> str:
        """Return the location as a fully qualified URI that resolves the same way on every node."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, fetched from the JVM as one string."""
        fs, path = self._resolve(pattern)
        paths = self._hadoop.FileUtil.stat2Paths(fs.globStatus(path))
        if not paths:
            return []
        # Py4J requires an array's type to match the parameter type exactly.
        object_array = self._gateway.new_array(self._java.Object, len(paths))
        self._java.System.arraycopy(paths, 0, object_array, 0, len(paths))
        joined_paths = self._java.org.apache.commons.lang3.StringUtils.join(
            object_array, "\0"
        )
        return sorted(joined_paths.split("\0"))

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file."""
        fs, path = self._resolve(location)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, location: str, text: str) -> None:
        """Write a small UTF-8 file."""
        fs, path = self._resolve(location)
        with closing(fs.create(path, True)) as stream:
            stream.write(text.encode("utf-8"))

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Use only on one that the caller has just created."""
        fs, path = self._resolve(directory)
        fs.delete(path, True)

    def join_parts(self, source_dir: str, target_path: str, start: str = "") -> None:
        """Atomically concatenate a directory's part files into one file, prefixed by ``start``."""
        fs, path = self._resolve(target_path)
        temp_path = self._hadoop.Path(
            path.getParent(), f".unfinished-{uuid.uuid4().hex}"
        )
        copy_bytes = self._java.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(fs.create(temp_path, False)) as output_stream:
            output_stream.write(start.encode("utf-8"))
            for part_fs, part_path in map(
                self._resolve, self.glob(f"{source_dir}/part-*")
            ):
                with closing(part_fs.open(part_path)) as input_stream:
                    copy_bytes(input_stream, output_stream, COPY_BUFFER_BYTES)
        rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            fs.getUri(), self._configuration
        )
        file_context.rename(temp_path, path, rename_options)
