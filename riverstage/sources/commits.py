"""Atomic writes using commit directories and marker files.

Overwriting files in place loses data if the job fails midway or also reads those files. Instead,
each write goes to its own directory and becomes visible only once its marker file exists::

    dim_station/commit=00000001-5f0c2a9e/_APPENDS     <- superseded by the next commit
    dim_station/commit=00000002-0b6e41d8/_REPLACES
    dim_station/commit=00000003-91d7b3c4/             <- an interrupted run; never read

Nothing is renamed or deleted, which suits object stores. Each location supports only one writer
at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from riverstage.session import session_settings
from riverstage.sources.files import HadoopFiles

# A commit appends rows, replaces earlier rows, or compacts the same rows into fewer files.
APPEND_MARKER = "_APPENDS"
REPLACE_MARKER = "_REPLACES"
COMPACT_MARKER = "_COMPACTS"
COMMIT_MARKERS = (APPEND_MARKER, REPLACE_MARKER, COMPACT_MARKER)

# Spark's default timestamp encoding has no statistics, which prevents predicate pushdown.
TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. The conflicting write is not committed."""


@dataclass(frozen=True)
class Commit:
    """A single write. Commits at a location are numbered consecutively from 1."""

    number: int
    folder: str
    marker: str


class CommitLog:
    """The ordered log of commits at one location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._files = HadoopFiles(spark)

    def newest_first(self) -> Iterator[Commit]:
        """Yield completed commits, latest first, listing once and checking markers lazily."""
        for commit_dir in reversed(self._files.glob(f"{self.location}/commit=*")):
            number = int(commit_dir.rpartition("commit=")[2].partition("-")[0])
            for marker in COMMIT_MARKERS:
                if self._files.exists(f"{commit_dir}/{marker}"):
                    yield Commit(number, commit_dir, marker)
                    break

    def newest(self) -> Commit | None:
        return next(self.newest_first(), None)

    def last_number(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return next((commit.number for commit in self.newest_first()), 0)

    def history(self, after: int = 0) -> list[Commit]:
        """Return the retained commits numbered above ``after``, oldest first."""
        return list(
            takewhile(lambda commit: commit.number > after, self.newest_first())
        )[::-1]

    @contextmanager
    def committing(self, marker: str, after: int | None = None) -> Iterator[Commit]:
        """Yield a pending commit for the block to write to, and finalize it if the block succeeds.

        Raises ``ConcurrentWriteError`` unless it directly follows commit ``after``, which defaults
        to the latest commit.
        """
        number = (self.last_number() if after is None else after) + 1
        commit_dir = f"{self.location}/commit={number:08d}-{uuid.uuid4().hex[:8]}"
        yield Commit(number, commit_dir, marker)
        if self.last_number() >= number:
            raise ConcurrentWriteError(f"{self.location} already has a commit {number}")
        self._files.write_text(f"{commit_dir}/{marker}", "")


def publish_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically replace the table at ``location`` with ``df`` and return the data read back.

    The latest commit directory is a plain Parquet table that any tool can read.
    """
    spark = df.sparkSession
    with (
        CommitLog(spark, location).committing(REPLACE_MARKER) as commit,
        session_settings(spark, TIMESTAMP_PUSHDOWN_SETTINGS),
    ):
        df.write.partitionBy(*partition_by).parquet(commit.folder)
    return spark.read.schema(df.schema).parquet(commit.folder).select(*df.columns)


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest table that ``publish_table`` wrote to ``location``."""
    if (commit := CommitLog(spark, location).newest()) is None:
        raise FileNotFoundError(f"nothing is published at {location}")
    return spark.read.parquet(commit.folder)
