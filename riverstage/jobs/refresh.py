"""Load new snapshots and incrementally refresh the published dashboard."""

from datetime import date

from pyspark.sql import DataFrame

from riverstage.jobs.load import load_snapshots
from riverstage.jobs.publish import PAYLOAD_FILE, publish_payload
from riverstage.reports.dashboard import entries_from_monthly_summaries
from riverstage.reports.figures import (
    METRIC_KEY,
    MONTHLY_SUMMARY_SCHEMA,
    find_changed_metrics,
    enrich_monthly_summary,
    summarise_by_month,
)
from riverstage.scratch import materialize
from riverstage.sources.csv_files import write_report
from riverstage.sources.files import HadoopFiles
from riverstage.sources.partitions import CommittedTable, partition_by_month
from riverstage.sources.warehouse import Warehouse


def refresh_dashboard(
    snapshots: DataFrame, warehouse: Warehouse, build_date: date, output_dir: str
) -> DataFrame:
    """Load the snapshots, publish ``dashboard.json``, and return the figures that changed.

    The payload is made from a monthly summary that is kept beside it. Only the first run reads all
    facts; later ones read the months that changed since, by this load or by any other job. The
    changes are also written as the report ``changed_figures``.

    The summary is committed last. So a stopped run leaves a whole payload, old or new, and the next
    run finishes the work and reports the same changes.
    """
    spark = warehouse.spark
    fact_table = warehouse.fact_table
    stations = warehouse.stations()
    location = f"{output_dir}/station_months"
    partitioning = partition_by_month("first_day")
    summary_table = CommittedTable(
        spark, location, MONTHLY_SUMMARY_SCHEMA, partitioning, order=["station_id"]
    )

    def publish(summary: DataFrame) -> None:
        publish_payload(
            entries_from_monthly_summaries(enrich_monthly_summary(summary, stations)),
            build_date,
            output_dir,
        )

    if summary_table.newest() is None:
        summary_table.replace(
            summarise_by_month(warehouse.facts()), version=fact_table.last_number()
        )
    old_summary = summary_table.read()
    contents = summary_table.contents()
    if not HadoopFiles(spark).exists(f"{output_dir}/{PAYLOAD_FILE}"):
        publish(old_summary)

    load_snapshots(snapshots, warehouse)
    changed_months = fact_table.changed_since(contents.version)
    recomputed = materialize(
        summarise_by_month(warehouse.facts_of_months(changed_months))
    )
    unchanged_months = (
        [] if changed_months is None else contents.pieces.keys() - changed_months
    )
    new_summary = summary_table.read(unchanged_months).unionByName(recomputed)
    publish(new_summary)

    changes = materialize(find_changed_metrics(old_summary, new_summary, stations))
    write_report(changes, f"{output_dir}/reports/changed_figures", METRIC_KEY)
    summary_table.replace(recomputed, changed_months, version=fact_table.last_number())
    return changes
