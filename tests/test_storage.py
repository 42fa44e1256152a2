from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, raise_error, when

from riverstage.scratch import new_scratch_path, get_shared_folder, temporary_table
from riverstage.session import session_settings
from riverstage.sources.commits import ConcurrentWriteError
from riverstage.sources.partitions import CommittedTable, Partitioning
from riverstage.sources.warehouse import Warehouse
from tests.building import make_fact, facts, collect_rows, stations, table
from tests.stopping import crash_before_commit
from tests.watching import partitions_written, unreadable


def make_int_df(*values):
    return table("n INT", [(value,) for value in values])


@pytest.fixture
def committed(spark, tmp_path):
    return CommittedTable(
        spark, str(tmp_path / "a table"), "n INT", initial=lambda: make_int_df(0)
    )


def test_commits_append_to_or_replace_initial_rows(committed):
    committed.append(make_int_df(1))
    snapshot_df = committed.read()
    committed.replace(snapshot_df.select((col("n") + 10).alias("n")))
    committed.append(make_int_df(2))
    assert collect_rows(committed.read()) == [(2,), (10,), (11,)]
    assert collect_rows(snapshot_df) == [(0,), (1,)]


def test_auto_compaction_merges_small_appends_and_skips_large_one(spark, tmp_path):
    target = CommittedTable(spark, str(tmp_path), "n INT", max_pieces=3)
    target.append(spark.range(-100_000, 0).toDF("n"))
    for value in range(6):
        target.append(make_int_df(value))
    (pieces,) = target.contents().pieces.values()
    assert len(pieces) == 3
    assert target.history()[0].folder.endswith(pieces[0])
    assert collect_rows(target.read().filter("n >= 0")) == [
        (value,) for value in range(6)
    ]


def test_failed_write_leaves_table_unchanged(spark, committed):
    failing_df = spark.range(9).select(
        when(col("id") == 8, raise_error(lit("no"))).alias("n")
    )
    with pytest.raises(PySparkException):
        committed.replace(failing_df)
    committed.append(make_int_df(1))
    assert collect_rows(committed.read()) == [(0,), (1,)]


def test_concurrent_write_rejects_later_commit(committed):
    with pytest.raises(ConcurrentWriteError):
        committed.append(
            make_int_df(1), check=lambda _: committed.append(make_int_df(2))
        )
    assert collect_rows(committed.read()) == [(0,), (2,)]


@pytest.fixture
def by_tens(spark, tmp_path):
    partitioning = Partitioning("tens", floor(col("n") / 10))
    return CommittedTable(
        spark,
        str(tmp_path),
        "n INT",
        partitioning,
        ["n"],
        lambda: make_int_df(1, 11, 21),
        2,
    )


def test_partition_overwrite_preserves_other_partitions_and_their_initial_rows(
    by_tens, tmp_path
):
    by_tens.append(make_int_df(2, 12, 22))
    with crash_before_commit(tmp_path.name):
        by_tens.replace(make_int_df(13), partitions=[1, 2])
    assert by_tens.read().count() == 6
    with unreadable(tmp_path, "tens=0"):
        by_tens.replace(make_int_df(13), partitions=[1, 2])
        assert collect_rows(by_tens.read([1, 2, 3])) == [(13,)]
    assert collect_rows(by_tens.read()) == [(1,), (2,), (13,)]


def test_auto_compaction_only_rewrites_appended_partitions_and_is_not_a_data_change(
    by_tens, tmp_path
):
    by_tens.append(make_int_df(2, 12))
    by_tens.append(make_int_df(3, 13), version=7)
    with unreadable(tmp_path, "tens=0"), partitions_written(tmp_path) as written:
        by_tens.append(make_int_df(14))
    assert written == {f"{tmp_path.name}/tens=1"}
    assert {key: len(pieces) for key, pieces in by_tens.contents().pieces.items()} == {
        0: 2,
        1: 1,
    }
    assert [by_tens.changed_since(commit_number) for commit_number in (1, 2, 3)] == [
        {0, 1},
        {1},
        set(),
    ]
    assert by_tens.has_applied(7) and not by_tens.has_applied(8)
    by_tens.replace(make_int_df(5))
    assert by_tens.changed_since(4) is None


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_upsert_updates_deletes_and_is_idempotent_per_version(
    spark, tmp_path, is_partitioned
):
    partitioning = Partitioning("letter", F.ascii("k")) if is_partitioned else None
    target = CommittedTable(spark, str(tmp_path), "k STRING, v INT", partitioning)
    steps = [
        (0, [("a", 1, False), ("b", 1, False)], [("a", 1), ("b", 1)]),
        (1, [("a", 2, False), ("c", None, False)], [("a", 2), ("b", 1), ("c", None)]),
        (1, [("a", 99, False)], [("a", 2), ("b", 1), ("c", None)]),
        (2, [("b", None, True), ("never", None, True)], [("a", 2), ("c", None)]),
        (5, [("b", 3, False), ("a", None, True)], [("b", 3), ("c", None)]),
    ]
    for version, changes, expected in steps:
        target.upsert(
            table("k STRING, v INT, retracted BOOLEAN", changes), ["k"], version
        )
        assert collect_rows(target.read()) == expected


def test_fact_ids_increase_across_loads(warehouse):
    warehouse.append_facts(facts(make_fact("2024-01-01", 1, id=70)))
    warehouse.append_facts(facts().drop("id"))
    appended_df = warehouse.append_facts(
        facts(make_fact("2023-01-01", 2), make_fact("2025-01-01", 3)).drop("id")
    )
    (first_id,), (second_id,) = collect_rows(appended_df, "id")
    assert 70 < first_id < second_id


def test_fact_files_are_sorted_and_have_timestamp_statistics(warehouse):
    days = [f"2024-01-{day:02d}" for day in range(28, 0, -1)]
    warehouse.append_facts(
        facts(*[make_fact(day, 1, grootheid=q) for day in days for q in "ZA"])
    )
    (path,) = Path(warehouse.location).glob(
        "fact_measurements/*/month=202401/*.parquet"
    )
    parquet_file = pq.ParquetFile(path)
    sort_keys = [
        (row["grootheid"], row["measured_at"])
        for row in parquet_file.read().to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)
    assert (
        parquet_file.metadata.row_group(0)
        .column(parquet_file.schema.names.index("measured_at"))
        .is_stats_set
    )


def test_overlay_warehouse_does_not_modify_base(spark, warehouse, tmp_path):
    warehouse.station_table.append(stations("a"))
    warehouse.append_facts(facts(make_fact("2024-01-01", 1)))
    overlay = Warehouse(spark, str(tmp_path / "trial"), base=warehouse)
    overlay.append_facts(facts(make_fact("2024-01-02", 2)).drop("id"))
    overlay.create_views()
    joined_df = spark.sql(
        "SELECT code, value_cm FROM fact_measurements NATURAL JOIN dim_station"
    )
    assert collect_rows(joined_df) == [("a", 1), ("a", 2)]
    assert collect_rows(warehouse.facts(), "value_cm") == [(1,)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(new_scratch_path(spark, "x")) for _ in range(2))
    assert first != second
    assert first.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_temporary_table_deletes_only_its_own_folder(spark):
    with temporary_table(make_int_df(1)) as outer:
        with temporary_table(make_int_df(2)) as inner:
            folder = Path(inner.inputFiles()[0].removeprefix("file://")).parent
            assert folder.exists()
        assert not folder.exists()
        assert collect_rows(outer) == [(1,)]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_are_restored_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(name) for name in settings] == ["8", "false"]
