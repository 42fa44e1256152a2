"""Run read-only warehouse checks and write the findings to CSV reports in an output directory."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riverstage.domain import FACT_KEY
from riverstage.jobs.findings import report_findings
from riverstage.jobs.load import loading_calendar
from riverstage.reports.integrity import (
    reconcile_with_archive,
    outcome_aggregates,
    summarise_rule_violations,
    find_rule_violations,
)
from riverstage.scratch import materialize
from riverstage.sources.csv_files import read_archive_lines
from riverstage.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def verify_warehouse(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Check key constraints, referential integrity and load rules, and return a summary.

    File storage does not enforce these. The ``violations`` report lists each failing row and rule.
    """
    facts = warehouse.facts()
    stations = warehouse.stations()
    violations = materialize(
        find_rule_violations(facts, stations, loading_calendar(warehouse))
    )
    location = f"{output_dir}/reports/violations"
    violation_count = report_findings(
        violations, "violations of warehouse rules", location, ["rule", "id"]
    )
    logger.info(
        "%s rules passed; see %s", "not all" if violation_count else "all", location
    )
    return summarise_rule_violations(violations, facts, stations)


def reconcile_archive(
    archive_dir: str, warehouse: Warehouse, output_dir: str
) -> DataFrame:
    """Run ``reconcile_archive_lines`` on the CSV files in ``archive_dir``."""
    return reconcile_archive_lines(
        read_archive_lines(warehouse.spark, archive_dir), warehouse, output_dir
    )


def reconcile_archive_lines(
    lines: DataFrame, warehouse: Warehouse, output_dir: str
) -> DataFrame:
    """Count the values an archive restore would keep, change or lose, per station and quantity.

    The ``archive_differences`` report lists each mismatched key with its source file and line.
    """
    warehouse_tables = (
        warehouse.facts(),
        warehouse.stations(),
        loading_calendar(warehouse),
    )
    reconciled = materialize(reconcile_with_archive(lines, *warehouse_tables))
    mismatches = reconciled.filter(col("difference").isNotNull())
    report_findings(
        mismatches.select("station_id", "grootheid", "difference.*"),
        "keys have another value in the archive",
        f"{output_dir}/reports/archive_differences",
        FACT_KEY,
    )
    totals = reconciled.agg(*outcome_aggregates()).first()
    verdict = "cannot" if totals.other_value or totals.stored_only else "can"
    logger.info(
        "the archive %s restore every stored value: %s", verdict, totals.asDict()
    )
    return reconciled.groupBy("station_id", "grootheid").agg(*outcome_aggregates())
