"""Exact deduplication of a new batch against immutable snapshots of the corpus.

Each snapshot is indexed once: its SHA-256 digests are partitioned into buckets, each with a binary
fuse filter. A new batch is grouped by digest and probed against those filters. Only filter
positives are looked up in the exact index, and only texts with a confirmed duplicate digest are
compared byte for byte.

The index also records which files contain each digest. Apart from the filters (nine bits per
digest), a batch reads only the buckets with filter positives and the files with confirmed matches.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from riverstage.llm.frames import (
    MAX_BROADCAST_ROWS,
    join_narrow,
    num_partitions_for,
    text_or_empty,
)
from riverstage.llm.fuse_filter import FuseFilter, build_fuse_filter
from riverstage.operators.bloom import flag_possible_matches
from riverstage.operators.joins import salted_join
from riverstage.scratch import new_scratch_path, materialize_as_parquet, temporary_table

BUCKET_SCHEMA = "digest binary, file string, copies long, bucket long"
FILTER_SCHEMA = (
    "bucket long, buckets long, seed long, segment_length long, cells binary"
)
DIGESTS_PER_BUCKET = 500_000
# Maximum number of buckets or files in a pruning predicate. Above this, fall back to a full scan.
MAX_NAMED_PLACES = 20_000


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents and the folder containing its ``index_snapshot`` output."""

    documents: DataFrame
    folder: str

    def digests(self) -> DataFrame:
        """Read the number of ``copies`` per ``digest`` and ``file``, partitioned by ``bucket``."""
        return self._read("digests", BUCKET_SCHEMA)

    def filters(self) -> DataFrame:
        """Read the fuse filters, one per non-empty bucket."""
        return self._read("filters", FILTER_SCHEMA)

    @cached_property
    def buckets(self) -> int:
        """The number of buckets in the digest index."""
        return self.filters().agg(F.max("buckets")).first()[0] or 1

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.documents.sparkSession.read.schema(schema).parquet(
            f"{self.folder}/{name}"
        )


def index_snapshot(
    documents: DataFrame, folder: str, digests_per_bucket: int = DIGESTS_PER_BUCKET
) -> Snapshot:
    """Write the digests and filters of ``documents`` to a new folder. No text is copied."""
    snapshot = Snapshot(documents, folder)
    file_digests = documents.select(
        _digest().alias("digest"), _file_name(documents).alias("file")
    )
    counts = file_digests.groupBy("digest", "file").agg(count("*").alias("copies"))
    with temporary_table(counts) as entries:
        buckets = max(
            num_partitions_for(entries.count(), digests_per_bucket),
            documents.sparkSession.sparkContext.defaultParallelism,
        )
        sort_cols = ["bucket", "digest", "file"]
        partitioned = (
            _assign_buckets(entries, buckets).drop("key").repartitionByRange(*sort_cols)
        )
        partitioned.sortWithinPartitions(sort_cols).write.partitionBy("bucket").parquet(
            f"{folder}/digests"
        )

    def build_bucket_filter(bucket: pa.Table) -> pa.Table:
        metadata = {"bucket": bucket["bucket"][0].as_py(), "buckets": buckets}
        return pa.Table.from_pylist(
            [metadata | asdict(build_fuse_filter(bucket["key"].to_numpy()))]
        )

    keys = _assign_buckets(snapshot.digests(), buckets).select("bucket", "key")
    keys.groupBy("bucket").applyInArrow(
        build_bucket_filter, FILTER_SCHEMA
    ).write.parquet(f"{folder}/filters")
    return snapshot


def prefilter_digests(
    digests: DataFrame, snapshot: Snapshot, digests_per_task: int = DIGESTS_PER_BUCKET
) -> DataFrame:
    """Filter distinct ``digests`` to those that may be in the snapshot.

    There are no false negatives, and the false positive rate is about 1/256. Digests are cogrouped
    with their bucket's filter, so no filter is broadcast. If the batch is much larger than the
    snapshot, buckets are salted and each filter is replicated across as many tasks as needed.
    """
    digests = digests.select("digest")
    buckets = snapshot.buckets
    num_salts = num_partitions_for(digests.count(), buckets * digests_per_task)
    probes = _assign_buckets(digests, buckets).withColumn(
        "share", pmod(F.hash("digest"), num_salts)
    )
    filters = snapshot.filters().withColumn(
        "share", explode(sequence(lit(0), lit(num_salts - 1)))
    )

    def probe_filter(probe_rows: pa.Table, filter_rows: pa.Table) -> pa.Table:
        if not probe_rows.num_rows or not filter_rows.num_rows:
            return pa.table({"digest": pa.array([], pa.binary())})
        fuse_filter = FuseFilter(
            **filter_rows.select(["seed", "segment_length", "cells"]).to_pylist()[0]
        )
        return probe_rows.select(["digest"]).filter(
            fuse_filter.may_contain(probe_rows["key"].to_numpy())
        )

    cogrouped = probes.groupBy("bucket", "share").cogroup(
        filters.groupBy("bucket", "share")
    )
    return cogrouped.applyInArrow(probe_filter, "digest binary")


def deduplicate_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot], report_snapshots: bool = False
) -> DataFrame:
    """Identify exact duplicates within ``batch`` and against ``snapshots``.

    Returns one row per batch document, plus one per snapshot document if ``report_snapshots`` is
    set. The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    A duplicate group contains all rows with identical text across the batch and snapshots, with
    null text treated as empty. ``keep_id`` is the group's largest id (nulls sort lowest), and
    exactly one row with that id is marked ``kept``. For redelivered rows, the snapshot copy takes
    precedence. Very long texts are hashed and compared in full. Other input columns are ignored.
    """
    batch_digests = materialize_as_parquet(_count_by_digest(batch))
    candidate_dfs = [batch_digests.filter(col("copies") > 1).select("digest")]
    snapshot_dfs = []
    for snapshot in snapshots:
        matches = _lookup_index_entries(
            materialize_as_parquet(prefilter_digests(batch_digests, snapshot)), snapshot
        )
        candidate_dfs.append(matches.select("digest"))
        if report_snapshots:
            digest_counts = (
                snapshot.digests()
                .groupBy("digest")
                .agg(F.sum("copies").alias("copies"))
            )
            duplicate_digests = digest_counts.filter(col("copies") > 1).select("digest")
            rows = _with_candidate_texts(
                snapshot.documents, [candidate_dfs[-1], duplicate_digests], "left"
            )
        else:
            rows = _read_indexed_documents(matches, snapshot.documents)
        snapshot_dfs.append(rows.withColumn("archived", lit(True)))
    batch_rows = _with_candidate_texts(batch, candidate_dfs, "left").withColumn(
        "archived", lit(False)
    )

    rows = reduce(DataFrame.unionByName, snapshot_dfs, batch_rows)
    keep_priority = struct(
        "doc_id", "archived", monotonically_increasing_id().alias("row_no")
    )
    grouped = _group_by_exact_text(
        materialize_as_parquet(
            rows.select("digest", "text", keep_priority.alias("own"))
        )
    )
    return grouped.filter(lit(report_snapshots) | ~col("own.archived")).select(
        "own.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("own.row_no") == col("keeper.row_no")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Run ``deduplicate_batch`` on a full table that has no existing snapshots.

    Documents up to the approximate median id form the initial snapshot, and the rest form the new
    batch. Empty input produces empty output.
    """
    median_id = documents.agg(percentile_approx("doc_id", 0.5, 100)).first()[0] or 0
    doc_id = col("doc_id")
    folder = new_scratch_path(documents.sparkSession, "snapshot")
    snapshot = index_snapshot(documents.filter(doc_id <= median_id), folder)
    batch = documents.filter((doc_id > median_id) | doc_id.isNull())
    return deduplicate_batch(batch, [snapshot], report_snapshots=True)


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _count_by_digest(documents: DataFrame) -> DataFrame:
    return documents.groupBy(_digest().alias("digest")).agg(count("*").alias("copies"))


def _assign_buckets(digests: DataFrame, buckets: int) -> DataFrame:
    key = xxhash64("digest")
    return digests.withColumns({"key": key, "bucket": pmod(key, buckets)})


def _file_name(documents: DataFrame) -> Column:
    """Return each row's source file name, or null if file metadata is unavailable."""
    try:
        return documents.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return lit(None).cast("string")


def _prune_files(rows: DataFrame, place: Column, wanted: DataFrame) -> DataFrame:
    """Filter ``place`` to the ``wanted`` buckets or files so that Spark can prune the scan.

    Returns all rows if ``wanted`` contains a null or more than ``MAX_NAMED_PLACES`` distinct values.
    """
    names = [
        name for (name,) in wanted.distinct().limit(MAX_NAMED_PLACES + 1).collect()
    ]
    return (
        rows
        if None in names or len(names) > MAX_NAMED_PLACES
        else rows.filter(place.isin(names))
    )


def _lookup_index_entries(positives: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the snapshot's index entries for ``positives``, dropping false positives."""
    buckets = _assign_buckets(positives, snapshot.buckets).select("bucket")
    entries = _prune_files(snapshot.digests(), col("bucket"), buckets)
    return materialize_as_parquet(join_narrow(entries, positives, ["digest"]))


def _read_indexed_documents(
    index_entries: DataFrame, documents: DataFrame
) -> DataFrame:
    """Read the documents referenced by ``index_entries``.

    Scans only the indexed files, falling back to a full scan if those files have been rewritten.
    """
    digest_dfs = [index_entries.select("digest")]
    pruned_docs = _prune_files(
        documents, _file_name(documents), index_entries.select("file")
    )
    matched_docs = materialize_as_parquet(
        _with_candidate_texts(pruned_docs, digest_dfs, "inner")
    )
    is_complete = matched_docs.count() == (
        index_entries.agg(F.sum("copies")).first()[0] or 0
    )
    return (
        matched_docs
        if is_complete
        else _with_candidate_texts(documents, digest_dfs, "inner")
    )


def _with_candidate_texts(
    documents: DataFrame, candidate_dfs: list[DataFrame], how: str
) -> DataFrame:
    """Return ``doc_id``, ``digest`` and ``text``, with null text for non-candidate digests.

    If there are too many candidates to broadcast, a Bloom filter nulls out most non-candidate
    texts before the shuffle.
    """
    candidates = materialize_as_parquet(
        reduce(DataFrame.union, candidate_dfs).distinct()
    )
    rows = documents.select(
        "doc_id", _digest().alias("digest"), text_or_empty().alias("text")
    )
    if (num_candidates := candidates.count()) > MAX_BROADCAST_ROWS:
        rows = flag_possible_matches(
            rows, candidates, xxhash64("digest"), num_candidates, "possible"
        )
        rows = rows.withColumn("text", when(col("possible"), col("text")))
    flagged = join_narrow(
        rows, candidates.withColumn("suspect", lit(True)), ["digest"], how
    )
    return flagged.select(
        "doc_id", "digest", when(col("suspect"), col("text")).alias("text")
    )


def _group_by_exact_text(rows: DataFrame) -> DataFrame:
    """Add ``keeper`` and ``group_size`` by grouping on text. Rows with null text are singletons."""
    singletons = rows.filter(col("text").isNull())
    singletons = singletons.withColumns(
        {"keeper": col("own"), "group_size": lit(1).cast("long")}
    )
    candidates = rows.filter(col("text").isNotNull())
    group_key = ["digest", "text"]
    groups = candidates.groupBy(*group_key).agg(
        F.max("own").alias("keeper"), count("*").alias("group_size")
    )
    groups = groups.withColumnRenamed("text", "group_text")
    joined = salted_join(candidates, groups, ["digest"], spread_by=["own"])
    exact_matches = joined.filter(col("text") == col("group_text"))
    return singletons.unionByName(exact_matches.drop("group_text"))
