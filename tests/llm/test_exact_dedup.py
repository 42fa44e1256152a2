import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, left, lit

from riverstage.llm import exact_dedup, frames
from riverstage.llm.exact_dedup import (
    Snapshot,
    deduplicate_batch,
    find_exact_duplicates,
    index_snapshot,
    prefilter_digests,
)
from riverstage.llm.fuse_filter import build_fuse_filter
from tests.building import collect_rows
from tests.llm.corpus import documents, make_partitioned_df, add_conflicting_columns

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 100, 1000, 11_500, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size + 100_000)
    fuse_filter = build_fuse_filter(np.repeat(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() < 1.3 / 256
    assert size < 100_000 or 8 * len(fuse_filter.cells) / size < 9.6


def test_prefilter_keeps_all_indexed_digests_with_few_false_positives(tmp_path):
    stored_df = documents((n, str(n)) for n in range(1000))
    snapshot = index_snapshot(stored_df, str(tmp_path), digests_per_bucket=50)
    digests = [hashlib.sha256(str(n).encode()).digest() for n in range(500, 6000)]
    digests_df = make_partitioned_df("digest binary", zip(digests))
    candidates = {
        digest
        for (digest,) in collect_rows(
            prefilter_digests(digests_df, snapshot, digests_per_task=90)
        )
    }
    assert candidates >= set(digests[:500])
    assert len(candidates) < 500 + 50


def test_deduplicates_within_batch_and_against_all_snapshots(tmp_path):
    older_df = documents(
        [(1, "old"), (2, "old"), (3, "in both"), (4, "untouched"), (50, "higher")]
    )
    newer_df = documents([(5, "in both"), (6, "sent again")])
    index_snapshot(older_df, f"{tmp_path}/older")
    snapshots = [
        Snapshot(older_df, f"{tmp_path}/older"),
        index_snapshot(newer_df, f"{tmp_path}/newer"),
    ]
    batch = ["old", "in both", "twice", "twice", "Twice", "twice ", "higher"]
    batch = add_conflicting_columns(
        documents([*enumerate(batch, 10), (6, "sent again")]), "kept", "archived"
    )
    assert collect_rows(deduplicate_batch(batch, snapshots), *DEDUP_RESULT_COLUMNS) == [
        (6, 6, 2, False),
        (10, 10, 3, True),
        (11, 11, 3, True),
        (12, 13, 2, False),
        (13, 13, 2, True),
        (14, 14, 1, True),
        (15, 15, 1, True),
        (16, 50, 2, False),
    ]


def test_digest_collisions_are_resolved_by_comparing_bytes(monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda: left("text", lit(1)).cast("binary")
    )
    corpus = enumerate(["aa", "ab", "ba", "ab", "ac", "bb"])
    assert collect_rows(
        find_exact_duplicates(documents(corpus)), "doc_id", "keep_id"
    ) == list(enumerate([0, 3, 2, 3, 4, 5]))


def test_deduplicates_skewed_batch_without_snapshots_or_broadcast(as_if_large):
    corpus = [(n, "hot" if n % 3 == 0 else str(n)) for n in range(3000)]
    result_df = deduplicate_batch(documents(corpus), [])
    assert collect_rows(result_df, *DEDUP_RESULT_COLUMNS) == [
        (n, 2997, 1000, n == 2997) if text == "hot" else (n, n, 1, True)
        for n, text in corpus
    ]


def test_single_document_batch_reads_only_matching_bucket_and_file(spark, tmp_path):
    documents((n, f"text {n}") for n in range(600)).write.parquet(f"{tmp_path}/texts")
    stored_df = spark.read.parquet(f"{tmp_path}/texts")
    snapshot = index_snapshot(stored_df, f"{tmp_path}/index", digests_per_bucket=50)
    entry = (
        snapshot.digests()
        .filter(col("digest") == hashlib.sha256(b"text 7").digest())
        .first()
    )
    files = [
        *tmp_path.glob("texts/*.parquet"),
        *tmp_path.glob("index/digests/*/*.parquet"),
    ]
    unrelated_files = [
        path
        for path in files
        if not {entry.file, f"bucket={entry.bucket}"} & {*path.parts}
    ]
    assert len(unrelated_files) >= 2 + 11
    # Corrupt the unrelated files so that reading any of them fails.
    for path in unrelated_files:
        path.write_bytes(bytes(path.stat().st_size))
    result_df = deduplicate_batch(documents([(900, "text 7")]), [snapshot])
    assert collect_rows(result_df, *DEDUP_RESULT_COLUMNS) == [(900, 900, 2, True)]


def test_matches_brute_force_with_compacted_files_and_many_candidates(
    spark, tmp_path, monkeypatch
):
    for module in (exact_dedup, frames):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 10)
    rng = random.Random(0)
    texts = [None, "", *map(str, range(300))]
    corpus = list(enumerate(rng.choices(texts, k=500)))
    rng.shuffle(corpus)
    snapshot_rows = corpus[:300]
    batch_rows = corpus[300:]
    for name in ("indexed", "compacted"):
        documents(snapshot_rows).write.parquet(f"{tmp_path}/{name}")
    index_snapshot(spark.read.parquet(f"{tmp_path}/indexed"), f"{tmp_path}/index")
    snapshot = Snapshot(
        spark.read.parquet(f"{tmp_path}/compacted"), f"{tmp_path}/index"
    )
    expected = []
    for doc_id, text in sorted(batch_rows):
        matching_ids = [
            other_id
            for other_id, other_text in corpus
            if (other_text or "") == (text or "")
        ]
        expected.append(
            (doc_id, max(matching_ids), len(matching_ids), doc_id == max(matching_ids))
        )
    assert (
        collect_rows(
            deduplicate_batch(documents(batch_rows), [snapshot]), *DEDUP_RESULT_COLUMNS
        )
        == expected
    )
