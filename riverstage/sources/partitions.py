"""Parquet tables updated incrementally by writing only the day or month partitions that change.

This works like Spark's dynamic partition overwrite, but is atomic. Each commit contains the
partitions it wrote and a small snapshot file that maps every partition to the commits holding its
current data::

    days/commit=00000007-5f0c2a9e/day=20260301/       <- still current
    days/commit=00000007-5f0c2a9e/day=20260302/
    days/commit=00000008-0b6e41d8/day=20260302/       <- replaces the one above
    days/commit=00000008-0b6e41d8/_contents.json

Reads and writes therefore open only the partitions they need, however long the history is.
A "piece" is the data that one commit wrote to one partition.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    dayofmonth,
    floor,
    lit,
    map_from_arrays,
)

from riverstage.functions.columns import ColumnOrName
from riverstage.functions.times import date_key, month_key
from riverstage.operators.merge import exclude_existing_keys
from riverstage.scratch import materialize
from riverstage.session import session_settings
from riverstage.sources.commits import (
    APPEND_MARKER,
    COMPACT_MARKER,
    TIMESTAMP_PUSHDOWN_SETTINGS,
    REPLACE_MARKER,
    Commit,
    CommitLog,
)
from riverstage.sources.files import limit_listing_parallelism
from riverstage.sources.schemas import conform, empty_table

CONTENTS_FILE = "_contents.json"
MAX_PIECES = 16
# Approximate input size per output file when compacting a monthly partition.
SLICE_BYTES = 32 << 20
# Partition key for the single partition of an unpartitioned table.
WHOLE = 0

# Validates the written rows before they are committed. If it raises, the table is unchanged.
ValidationCheck = Callable[[DataFrame], None]
# A version number, or a function that derives one from the written rows.
Version = int | Callable[[DataFrame], int]


@dataclass(frozen=True)
class Partitioning:
    """A partition column ``name`` and an integer ``key`` with calendar-bounded cardinality.

    ``progress`` is a row's relative position within its partition, in the range [0, 1).
    """

    name: str
    key: Column
    progress: Column | None = None


def partition_by_day(date_col: ColumnOrName) -> Partitioning:
    return Partitioning("day", date_key(date_col))


def partition_by_month(date_col: ColumnOrName) -> Partitioning:
    return Partitioning("month", month_key(date_col), (dayofmonth(date_col) - 1) / 31)


@dataclass
class TableSnapshot:
    """The state of a table as of commit ``number``.

    ``pieces`` maps each partition to the commits holding its data, oldest first. ``touched`` lists
    the partitions whose rows this commit changed, and ``replaced`` those where the table's initial
    rows are superseded. For both lists, ``None`` means all partitions.
    """

    number: int = 0
    version: int | None = None
    pieces: dict[int, list[str]] = field(default_factory=dict)
    touched: list[int] | None = field(default_factory=list)
    replaced: list[int] | None = field(default_factory=list)


class CommittedTable(CommitLog):
    """A table that supports atomic appends and partition overwrites.

    ``initial`` supplies the table's rows before its first commit. Files are sorted by ``order``.
    If an append leaves a partition with more than ``max_pieces`` pieces, the latest are compacted.
    A write can be made idempotent with an increasing ``version``, such as a micro-batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partitioning: Partitioning | None = None,
        order: Sequence[str] = (),
        initial: Callable[[], DataFrame] | None = None,
        max_pieces: int = MAX_PIECES,
    ) -> None:
        super().__init__(spark, location)
        self.schema = schema
        self.partitioning = partitioning
        self.order = order
        self.initial = initial
        self.max_pieces = max_pieces
        self._key = partitioning.key if partitioning else lit(WHOLE)

    def contents(self) -> TableSnapshot:
        return next(map(self._contents_after, self.newest_first()), TableSnapshot())

    def has_applied(self, version: int) -> bool:
        """Return whether a write with this version or a later one has been committed."""
        committed_version = self.contents().version
        return committed_version is not None and committed_version >= version

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition keys of ``rows``."""
        return set(rows.agg(collect_set(self._key)).first()[0])

    def changed_since(self, number: int) -> set[int] | None:
        """Return the partitions changed after commit ``number``, or None if any might have been."""
        commits = self.history(after=number)
        if len(commits) != self.last_number() - number:
            return None
        changed_keys = [self._contents_after(commit).touched for commit in commits]
        return (
            None
            if None in changed_keys
            else {key for keys in changed_keys for key in keys}
        )

    def read(
        self, partitions: Collection[int] | None = None, initial: bool = True
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits.

        If ``initial`` is false, return only the rows written by commits.
        """
        snapshot = self.contents()
        keys = (
            snapshot.pieces
            if partitions is None
            else snapshot.pieces.keys() & set(partitions)
        )
        dfs = (
            [self._read_pieces({key: snapshot.pieces[key] for key in keys})]
            if keys
            else []
        )
        if initial and self.initial and snapshot.replaced is not None:
            initial_df = self.initial()
            if snapshot.replaced:
                initial_df = initial_df.filter(
                    ~self._key.isin(snapshot.replaced) | self._key.isNull()
                )
            dfs.append(
                initial_df
                if partitions is None
                else initial_df.filter(self._key.isin(*partitions))
            )
        return reduce(
            DataFrame.unionByName, dfs or [empty_table(self.spark, self.schema)]
        )

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        return self._scan([commit.folder for commit in commits])

    def append(
        self,
        rows: DataFrame,
        version: Version | None = None,
        check: ValidationCheck | None = None,
        *,
        is_clustered: bool = False,
    ) -> DataFrame:
        """Append ``rows`` and return them as read back. ``is_clustered`` skips the shuffle."""
        rows = rows if is_clustered else self._clustered(rows)
        snapshot = self._successor(replacing=[])
        written_df = self._write(rows, APPEND_MARKER, snapshot, version, check)
        keys_to_compact = [
            key
            for key in snapshot.touched
            if len(snapshot.pieces[key]) > self.max_pieces
        ]
        if keys_to_compact:
            self._merge(
                {
                    key: self._worth_merging(key, snapshot.pieces[key])
                    for key in keys_to_compact
                }
            )
        return written_df

    def append_once(self, rows: DataFrame, version: int) -> None:
        if not self.has_applied(version):
            self.append(rows, version)

    def append_if_any(self, rows: DataFrame) -> DataFrame:
        """Append and return ``rows``, skipping the commit if there are none."""
        rows = materialize(conform(rows, self.schema))
        return rows if rows.isEmpty() else self.append(rows)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        version: int | None = None,
        check: ValidationCheck | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``."""
        if version is None or not self.has_applied(version):
            snapshot = self._successor(replacing=partitions)
            self._write(self._clustered(rows), REPLACE_MARKER, snapshot, version, check)

    def upsert(self, changes_df: DataFrame, key: Sequence[str], version: int) -> None:
        """Insert or update one row per key, or delete it if the ``retracted`` column is true.

        The key must determine the partition and must not contain nulls.
        """
        if self.has_applied(version):
            return
        changes_df = materialize(
            conform(changes_df, f"{self.schema}, retracted BOOLEAN")
        )
        affected_partitions = self.partitions_of(changes_df)
        upserts_df = changes_df.filter(~col("retracted").eqNullSafe(True)).drop(
            "retracted"
        )
        unchanged_df = exclude_existing_keys(
            self.read(affected_partitions), changes_df, key
        )
        self.replace(unchanged_df.unionByName(upserts_df), affected_partitions, version)

    def compact(
        self, partitions: Collection[int], check: ValidationCheck | None = None
    ) -> DataFrame:
        """Compact each given partition into one sorted piece and return the committed rows."""
        pieces = self.contents().pieces
        return self._merge({key: pieces[key] for key in partitions}, check)

    def _contents_after(self, commit: Commit) -> TableSnapshot:
        metadata = json.loads(self._files.read_text(f"{commit.folder}/{CONTENTS_FILE}"))
        pieces = {
            int(key): commit_names
            for key, commit_names in metadata.pop("pieces").items()
        }
        return TableSnapshot(pieces=pieces, **metadata)

    def _successor(self, replacing: Collection[int] | None) -> TableSnapshot:
        """Return the base snapshot for the next commit, excluding the partitions it replaces."""
        current = self.contents()
        if replacing is None:
            return TableSnapshot(current.number, current.version, {}, None, None)
        pieces = {
            key: commit_names
            for key, commit_names in current.pieces.items()
            if key not in replacing
        }
        has_initial = self.initial and current.replaced is not None
        replaced = sorted({*current.replaced, *replacing}) if has_initial else None
        return TableSnapshot(
            current.number, current.version, pieces, sorted(replacing), replaced
        )

    def _worth_merging(self, key: int, commit_names: list[str]) -> list[str]:
        """Select the latest pieces to compact, stopping before one larger than their total size."""
        sizes = self._sizes(key, commit_names)
        start = len(commit_names) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return commit_names[start:]

    def _merge(
        self, latest_pieces: dict[int, list[str]], check: ValidationCheck | None = None
    ) -> DataFrame:
        snapshot = self._successor(replacing=[])
        for key, commit_names in latest_pieces.items():
            del snapshot.pieces[key][-len(commit_names) :]
        return self._write(
            self._sliced(latest_pieces), COMPACT_MARKER, snapshot, None, check
        )

    def _sliced(self, pieces: dict[int, list[str]]) -> DataFrame:
        """Read the given pieces and repartition them so each output file's rows are in one task.

        Range partitioning needs an extra scan of all rows. When ``progress`` is available, it is
        used instead to bucket each partition into a number of slices based on its stored size.
        Rebalancing splits any oversized slice.
        """
        df = self._read_pieces(pieces)
        if not self.partitioning or self.partitioning.progress is None:
            return df.repartitionByRange(self._key, *(self.order or df.columns))
        slice_counts = [
            sum(self._sizes(key, commit_names)) // SLICE_BYTES + 1
            for key, commit_names in pieces.items()
        ]
        num_slices = map_from_arrays(lit(list(pieces)), lit(slice_counts))[
            col("_partition")
        ]
        return (
            df.withColumn("_partition", self._key)
            .withColumn("_slice", floor(self.partitioning.progress * num_slices))
            .hint("rebalance", "_partition", "_slice")
        )

    def _sizes(self, key: int, commit_names: list[str]) -> list[int]:
        return [self._files.size(self._folder(name, key)) for name in commit_names]

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition key so that each partition's file count scales with its size."""
        if not self.partitioning:
            return rows
        return rows.withColumn("_partition", self._key).hint("rebalance", "_partition")

    def _write(
        self,
        rows: DataFrame,
        marker: str,
        snapshot: TableSnapshot,
        version: Version | None,
        check: ValidationCheck | None,
    ) -> DataFrame:
        """Commit ``rows`` as new pieces, updating ``snapshot`` in place."""
        partition_cols = (
            {self.partitioning.name: self._key} if self.partitioning else {}
        )
        rows = conform(rows, self.schema).withColumns(partition_cols)
        if self.order:
            rows = rows.sortWithinPartitions(*partition_cols, *self.order)
        with self.committing(marker, after=snapshot.number) as commit:
            with session_settings(rows.sparkSession, TIMESTAMP_PUSHDOWN_SETTINGS):
                rows.write.partitionBy(*partition_cols).parquet(commit.folder)
            written_df = self.read_commits([commit])
            if check:
                check(written_df)
            partition_dirs = self._files.glob(f"{commit.folder}/*=*")
            keys = (
                [int(path.rpartition("=")[2]) for path in partition_dirs]
                if partition_cols
                else [WHOLE]
            )
            snapshot.number = commit.number
            if version is not None:
                snapshot.version = version(written_df) if callable(version) else version
            for key in keys:
                snapshot.pieces.setdefault(key, []).append(basename(commit.folder))
            if marker != COMPACT_MARKER and snapshot.touched is not None:
                snapshot.touched = sorted({*snapshot.touched, *keys})
            self._files.write_text(
                f"{commit.folder}/{CONTENTS_FILE}", json.dumps(asdict(snapshot))
            )
        return written_df

    def _folder(self, name: str, key: int) -> str:
        partition_suffix = (
            f"/{self.partitioning.name}={key}" if self.partitioning else ""
        )
        return f"{self.location}/{name}{partition_suffix}"

    def _read_pieces(self, pieces: dict[int, list[str]]) -> DataFrame:
        return self._scan(
            sorted(self._folder(name, key) for key in pieces for name in pieces[key])
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )
