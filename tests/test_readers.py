"""Tests for reading archive folders, registries and catalogue exports from disk."""

import pytest
from pyspark.sql.functions import col, lit

from riverstage.ingest.archive import parse_archive
from riverstage.ingest.stations import parse_catalogue_locations
from riverstage.scratch import materialize
from riverstage.session import session_settings
from riverstage.sources.catalogues import read_location_pages, read_series_catalogue
from riverstage.sources.csv_files import (
    WRITE_OPTIONS,
    read_archive_lines,
    format_reading_columns,
    write_readings,
)
from riverstage.sources.manifests import MANIFEST_SCHEMA
from riverstage.sources.registries import read_station_registry, read_threshold_registry
from riverstage.sources.schemas import POLLED_READINGS_SCHEMA
from riverstage.sources.tables import Tables
from tests.building import make_polled_reading, collect_rows, table
from tests.comparing import assert_same_rows


def write_file(folder, file_name, records):
    readings = table(POLLED_READINGS_SCHEMA, records).withColumn(
        "file_name", lit(file_name)
    )
    manifest = table(
        MANIFEST_SCHEMA,
        [{"kind": "level", "file_name": file_name, "row_count": len(records)}],
    )
    write_readings(
        materialize(readings).orderBy("file_name", "row_id"), str(folder), manifest
    )


def test_small_input_splits_preserve_all_lines(spark, small_data, tmp_path):
    lines = Tables(spark, str(small_data)).archive_lines()
    for file_name, _, text in collect_rows(lines):
        with (tmp_path / file_name).open("a", encoding="utf-8", newline="\r\n") as file:
            print(text, file=file)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        actual_df = read_archive_lines(spark, str(tmp_path))
    assert_same_rows(actual_df, lines.filter(col("file_name").endswith("_3y.csv")))


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for station in range(20 * cores):
        (tmp_path / f"s{station}_3y.csv").write_text("timestamp\nt1\n")
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        lines = read_archive_lines(spark, str(tmp_path))
    assert lines.count() == 40 * cores
    assert lines.rdd.getNumPartitions() <= 4 * cores


def test_writes_one_file_per_station_byte_identical_to_spark_csv_writer(tmp_path):
    file_names = ["a_3y.csv", "b/../%=: [x]_3y.csv", None]
    texts = [None, "", " x ", '"', "a,b", "#", "Ë\\", "one\r\ntwo"]
    records = [
        make_polled_reading("2024-01-01", 1.5, text, status=text, file_name=file_name)
        for file_name in file_names
        for text in texts
    ]
    readings = table(f"{POLLED_READINGS_SCHEMA}, file_name STRING", records).coalesce(1)
    write_readings(readings, str(tmp_path / "ours"), table(MANIFEST_SCHEMA, []))
    writer = readings.select(*format_reading_columns(), "file_name").write.options(
        **WRITE_OPTIONS
    )
    writer.partitionBy("file_name").csv(str(tmp_path / "sparks"))

    def read_files(pattern):
        return sorted(
            (path.parent.name, path.read_bytes()) for path in tmp_path.glob(pattern)
        )

    assert len(read_files("ours/*/file_name=*/*")) == len(file_names)
    assert read_files("ours/*/file_name=*/*") == read_files("sparks/file_name=*/part-*")


def test_parses_old_and_new_csv_layouts_in_same_folder(spark, tmp_path):
    (tmp_path / "old_3y.csv").write_text(
        "station_code,timestamp,value_cm,proces_type,hoedanigheid,quality_code,status\n"
        'ignored,t1, 1,meting,NAP,00,"checked, by hand",surplus\n\nold,t2\n'
    )
    (tmp_path / "new_debiet_3y.csv").write_text(
        "station_code,timestamp,value_cm,grootheid,proces_type,hoedanigheid,quality_code,status\n"
        "new,t3,3,Q,meting,NVT,,\nnew,t4,4,,meting,NVT,25.0,final\n"
    )
    raw_df = parse_archive(read_archive_lines(spark, str(tmp_path))).drop("file_name")
    assert collect_rows(raw_df) == [
        (2, "new", "t3", "3", "Q", "meting", "NVT", None, None),
        (2, "old", "t1", " 1", "WATHTE", "meting", "NAP", "00", "checked, by hand"),
        (3, "new", "t4", "4", None, "meting", "NVT", "25.0", "final"),
        (4, "old", "t2", None, "WATHTE", None, None, None, None),
    ]


@pytest.mark.parametrize("name", [".", "absent"])
def test_folder_without_archive_files_returns_no_rows(spark, tmp_path, name):
    (tmp_path / "a_3y.csv.bak").write_text("station_code\na\n")
    assert (
        collect_rows(parse_archive(read_archive_lines(spark, str(tmp_path / name))))
        == []
    )


def test_multipart_file_round_trip_preserves_row_order(spark, tmp_path, as_if_large):
    code, status = "é +/%2B={x}*", ' "a",\nb'
    records = [
        make_polled_reading("2024-01-01", float(n), code, row_id=n, status=status)
        for n in range(500)
    ]
    write_file(tmp_path, f"{code}_3y.csv", records)
    assert len(list(tmp_path.glob("*/file_name=*/part-*"))) > 1
    raw_df = parse_archive(read_archive_lines(spark, str(tmp_path)))
    assert collect_rows(raw_df, "line_no", "station_code", "value_cm", "status") == [
        (n + 2, code, f"{n}.0", ' "a", b') for n in range(500)
    ]


def test_written_file_overrides_plain_csv_with_same_name(spark, tmp_path):
    for code in "ab":
        (tmp_path / f"{code}_3y.csv").write_text("timestamp,value_cm\nlong ago,1\n")
    write_file(tmp_path, "a_3y.csv", [make_polled_reading("2024-01-01", 2.0)])
    raw_df = parse_archive(read_archive_lines(spark, str(tmp_path)))
    assert collect_rows(raw_df, "station_code", "value_cm") == [
        ("a", "2.0"),
        ("b", "1"),
    ]


def test_registry_entries_are_numbered_by_path_then_list_order(spark, tmp_path):
    (tmp_path / "1.yaml").write_text(
        "stations:\n  # a comment\n  - {code: z.z, name: Ëiland, river: Wend, extra: 1}\n"
        "  - name: 12\n",
        encoding="utf-8",
    )
    (tmp_path / "2.json").write_text('{"stations": [{"code": "a", "region": "North"}]}')
    (tmp_path / "3.yaml").write_text("something_else: true\n")
    assert collect_rows(read_station_registry(spark, str(tmp_path))) == [
        (1, "z.z", "Ëiland", "Wend", None, None),
        (2, None, "12", None, None, None),
        (3, "a", None, None, "North", None),
    ]
    assert collect_rows(read_station_registry(spark, str(tmp_path / "3.yaml"))) == []


def test_reads_threshold_registry(spark, tmp_path):
    path = tmp_path / "levels.yaml"
    path.write_text(
        "thresholds:\n  a.b:\n    naam: A\n    verlaagd: -40\n    hoogwater: 120.5\n"
    )
    thresholds_df = read_threshold_registry(spark, str(path))
    assert collect_rows(thresholds_df, "code", "verlaagd", "verhoogd", "hoogwater") == [
        ("a.b", -40, None, 120.5)
    ]


def test_non_numeric_threshold_raises(spark, tmp_path):
    path = tmp_path / "levels.yaml"
    path.write_text("thresholds:\n  a:\n    hoogwater: high\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_threshold_registry(spark, str(path)).collect()


def test_catalogue_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        'FID,GROOTHEIDCODE,NAAM,CODE,WAARDE_LAATSTE_METING\n1,Q,"Quay, north",q,007\n'
    )
    catalogue = read_series_catalogue(spark, str(path))
    assert collect_rows(catalogue) == [
        ("q", "Quay, north", "Q", None, None, "007", None)
    ]


def test_location_pages_are_numbered_in_path_order(spark, tmp_path):
    (tmp_path / "b.json").write_text(
        '{\n "LocatieLijst": [{"Code": "y", "Lat": 1, "Lon": 2}]\n}'
    )
    (tmp_path / "a.json").write_text('{"LocatieLijst": [{}, "stray", {"Code": "x"}]}')
    locations = parse_catalogue_locations(read_location_pages(spark, str(tmp_path)))
    rows = collect_rows(locations, "page_no", "entry_no", "code")
    assert rows == [(1, 0, None), (1, 1, None), (1, 2, "x"), (2, 0, "y")]
