"""Migrate a legacy fact table that predates the quantity column into a warehouse."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riverstage.domain import FACT_KEY
from riverstage.ingest.cleaning import with_default_quantity
from riverstage.jobs.findings import CheckFailed, report_findings
from riverstage.operators.merge import exclude_existing_keys
from riverstage.reports.integrity import repeated_keys
from riverstage.scratch import materialize
from riverstage.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def migrate_fact_key(
    legacy_facts: DataFrame, warehouse: Warehouse, *, allow_repeated_keys: bool = False
) -> DataFrame:
    """Copy a fact table into the warehouse, using the fact key that includes the quantity.

    If ``grootheid`` is missing, all rows are labelled as levels; otherwise it is preserved. Ids are
    preserved unless the lowest is at or below the warehouse's highest used id. The write is
    committed only after its row count and key uniqueness are validated. ``legacy_facts`` is not
    modified, and existing keys are skipped. Returns the rows written.

    The full table is also checked for duplicate keys afterwards. With ``allow_repeated_keys``,
    duplicates are retained and their keys are listed in the warehouse's ``repeated_keys`` report.
    """
    pending = exclude_existing_keys(
        with_default_quantity(legacy_facts), warehouse.facts(), FACT_KEY
    )
    expected_count, min_id = pending.agg(count("*"), F.min("id")).first()
    max_used_id = warehouse.highest_fact_id()
    if expected_count and max_used_id and min_id <= max_used_id:
        pending = pending.drop("id")

    def validate(written: DataFrame) -> None:
        if (row_count := written.count()) != expected_count:
            raise CheckFailed(
                f"the migration wrote {row_count} rows instead of {expected_count}"
            )
        if not allow_repeated_keys and (
            duplicate_count := _report_duplicate_keys(written, warehouse)
        ):
            raise CheckFailed(
                f"{duplicate_count} keys occur more than once in the table to migrate"
            )

    migrated = warehouse.append_facts(pending, check=validate)
    _report_duplicate_keys(warehouse.facts(), warehouse)
    logger.info("migrated %d facts", expected_count)
    return migrated


def _report_duplicate_keys(facts: DataFrame, warehouse: Warehouse) -> int:
    duplicates = materialize(repeated_keys(facts))
    location = warehouse.report_location("repeated_keys")
    return report_findings(
        duplicates, "fact keys occur more than once", location, FACT_KEY
    )
