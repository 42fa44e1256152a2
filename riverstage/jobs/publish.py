"""Publish the dashboard payload, exports and samples for users and reporting tools."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, concat, lit, posexplode, when

from riverstage.domain import SECONDS_PER_HOUR
from riverstage.jobs.load import loading_calendar
from riverstage.reports.clean_series import clean_levels
from riverstage.reports.dashboard import (
    LIST_SECTIONS,
    SECTIONS,
    SUMMARY,
    dashboard_entries,
    entry_json,
    with_entry_number,
    payload_sizes,
    cast_decimals_to_double,
)
from riverstage.reports.derived_alarms import derive_alarm_heights
from riverstage.reports.snapshots import sample_snapshot_head
from riverstage.reports.warehouse import denormalize_facts
from riverstage.reports.waves import (
    CREST_WINDOW_HOURS,
    MAX_TRAVEL_HOURS,
    track_flood_waves,
)
from riverstage.scratch import materialize, new_scratch_path
from riverstage.sources.commits import publish_table
from riverstage.sources.csv_files import write_report
from riverstage.sources.files import HadoopFiles
from riverstage.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PAYLOAD_FILE = "dashboard.json"


def build_dashboard(
    warehouse: Warehouse, build_date: date, output_dir: str
) -> DataFrame:
    """Publish the dashboard's data as ``dashboard.json`` in ``output``, and return its entries."""
    entries = dashboard_entries(warehouse.facts(), warehouse.stations())
    return publish_payload(entries, build_date, output_dir)


def publish_payload(entries: DataFrame, build_date: date, output_dir: str) -> DataFrame:
    """Replace ``dashboard.json`` in one step by these entries, and return them numbered.

    Executors write the document in ordered parts, which are then joined as a stream of bytes. So
    it has one format at every size, and a section that is too large for a browser only warns.
    """
    spark = entries.sparkSession
    entries = materialize(with_entry_number(entries))
    for stats in payload_sizes(entries).collect():
        log_level = logging.WARNING if stats.too_large else logging.INFO
        logger.log(
            log_level,
            "%s: %d rows, %.1f KB",
            stats.section,
            stats.entries,
            stats.size_kb,
        )

    parts_dir = new_scratch_path(spark, "payload")
    lines = _build_payload_lines(entries, build_date).orderBy("section_no", "entry_no")
    lines.select("text").write.text(parts_dir, compression="none")
    HadoopFiles(spark).join_parts(parts_dir, f"{output_dir}/{PAYLOAD_FILE}")
    return cast_decimals_to_double(entries)


def export_wide_facts(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Publish the facts joined to both dimensions as ``wide_facts`` and return them.

    The latest commit's directory is a plain Parquet table, partitioned by year, that any reporting
    tool can read.
    """
    wide_facts = denormalize_facts(
        warehouse.facts(), warehouse.stations(), loading_calendar(warehouse)
    )
    return publish_table(wide_facts, f"{output_dir}/wide_facts", partition_by=["year"])


def publish_clean_levels(
    warehouse: Warehouse, output_dir: str, max_gap_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Publish the levels resampled to a ten-minute grid as ``clean_levels`` and return them."""
    return publish_table(
        clean_levels(warehouse.facts(), max_gap_seconds), f"{output_dir}/clean_levels"
    )


def publish_alarm_heights(
    alarms: DataFrame, links: DataFrame, warehouse: Warehouse, output_dir: str
) -> DataFrame:
    """Publish all official and illustrative alarm heights as ``alarm_heights`` and return them.

    Neither the official list nor the warehouse is modified.
    """
    heights = derive_alarm_heights(
        warehouse.facts(), warehouse.stations(), alarms, links
    )
    return publish_table(heights, f"{output_dir}/alarm_heights")


def publish_flood_waves(
    warehouse: Warehouse,
    links: DataFrame,
    output_dir: str,
    crest_hours: int = CREST_WINDOW_HOURS,
    travel_hours: int = MAX_TRAVEL_HOURS,
) -> DataFrame:
    """Publish all crests and their assigned flood waves as ``flood_waves`` and return them."""
    crests = track_flood_waves(
        warehouse.facts(), warehouse.stations(), links, crest_hours, travel_hours
    )
    return publish_table(crests, f"{output_dir}/flood_waves")


def publish_snapshot_sample(
    snapshots: DataFrame, output_dir: str, size: int = 100
) -> DataFrame:
    """Write the first rows of each snapshot to the ``sample`` CSV report and return them."""
    sample = materialize(sample_snapshot_head(snapshots, size))
    write_report(sample, f"{output_dir}/reports/sample", ["polled_at", "sample_no"])
    return sample


def _build_payload_lines(entries: DataFrame, build_date: date) -> DataFrame:
    """Build the lines of the JSON document: one per entry and one per section boundary."""
    first_section, *other_sections = [section.name for section in LIST_SECTIONS]
    delimiters = [
        f'{{"{SUMMARY.name}":',
        f',"{first_section}":[',
        *[f'],"{name}":[' for name in other_sections],
        f'],"built":"{build_date.isoformat()}"}}',
    ]
    delimiter_lines = entries.sparkSession.range(1).select(
        posexplode(lit(delimiters)).alias("section_no", "text"),
        lit(0).alias("entry_no"),
    )
    section_names = lit([section.name for section in SECTIONS])
    comma = when(col("entry_no") > 1, ",").otherwise("")
    return delimiter_lines.unionByName(
        entries.select(
            (array_position(section_names, col("section")) - 1).alias("section_no"),
            "entry_no",
            concat(comma, entry_json()).alias("text"),
        )
    )
