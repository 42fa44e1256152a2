"""Compact the monthly fact table partitions that repeated loads have fragmented."""

import logging

from pyspark.sql import DataFrame

from riverstage.jobs.findings import require_same_rows
from riverstage.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def compact_facts(warehouse: Warehouse) -> DataFrame:
    """Compact each fragmented monthly partition into one sorted piece; return the fact table.

    Loads already merge a month's newest pieces; this job runs a full compaction. The rewrite is
    committed only after validation, and summaries do not treat it as a new load. Other partitions
    are not read, nor is the initial export that a warehouse may have been bootstrapped from.
    """
    table = warehouse.fact_table
    pieces_by_month = table.contents().pieces
    fragmented_months = [
        month for month, pieces in pieces_by_month.items() if len(pieces) > 1
    ]
    original_df = compacted_df = table.read(fragmented_months, initial=False)
    if fragmented_months:
        compacted_df = table.compact(
            fragmented_months,
            lambda written_df: require_same_rows(
                written_df, original_df, "compacted facts"
            ),
        )
    counts = (
        len(fragmented_months),
        len(pieces_by_month),
        len(original_df.inputFiles()),
        len(compacted_df.inputFiles()),
    )
    logger.info("compacted %d of %d months from %d files into %d", *counts)
    return warehouse.facts()
