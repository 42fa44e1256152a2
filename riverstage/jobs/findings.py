"""Validate written data, and log and report data quality findings."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, shiftright, xxhash64, zeroifnull

from riverstage.functions.documents import to_compact_json
from riverstage.sources.csv_files import read_report, write_report

logger = logging.getLogger(__name__)

MAX_LOGGED_EXAMPLES = 10

# Sum hashes in chunks to avoid slow wide decimals. A bigint can sum two trillion such chunks.
HASH_SUM_BITS = 22


class CheckFailed(RuntimeError):
    """Raised when a job's input or output fails validation."""


def compute_fingerprints(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and hash sums per group, which add up to the table's fingerprint."""
    # xxhash64 ignores nulls, so include each column's null flag in the hash.
    row_hash = xxhash64(*columns, *[isnull(name) for name in columns])
    hash_sums = [
        F.sum(shiftright("_hash", shift).bitwiseAND(2**HASH_SUM_BITS - 1)).alias(
            f"hash_sum_{shift}"
        )
        for shift in range(0, 64, HASH_SUM_BITS)
    ]
    return (
        df.withColumn("_hash", row_hash)
        .groupBy(*group_by)
        .agg(F.count("*").alias("row_count"), *hash_sums)
    )


def require_same_rows(actual: DataFrame, expected: DataFrame, description: str) -> None:
    """Raise if the row counts or hash sums differ. No rows need to be sorted or shuffled."""
    require_matching_fingerprints(
        compute_fingerprints(actual, expected.columns), expected, description
    )


def require_matching_fingerprints(
    fingerprints: DataFrame, expected: DataFrame, description: str
) -> None:
    """Like ``require_same_rows``, but takes ``compute_fingerprints`` output for the actual rows."""
    expected_fingerprint = compute_fingerprints(expected, expected.columns)
    row_count, *hash_sums = map(F.sum, expected_fingerprint.columns)
    actual_totals, expected_totals = (
        fingerprints.agg(zeroifnull(row_count), *hash_sums)
        .union(expected_fingerprint)
        .collect()
    )
    if actual_totals != expected_totals:
        raise CheckFailed(
            f"the {actual_totals[0]} {description} differ from the {expected_totals[0]} that were expected"
        )


def report_findings(
    findings: DataFrame, description: str, location: str, order: Sequence[str]
) -> int:
    """Overwrite the CSV report at ``location``, log any ``findings`` and return their count."""
    report_dir = write_report(findings, location, order)
    written = read_report(findings.sparkSession, location, findings.schema.toDDL())
    return log_findings(written, description, listed_in=report_dir)


def log_findings(findings: DataFrame, description: str, listed_in: str) -> int:
    """Count ``findings`` and, if there are any, log a warning with their location and examples."""
    examples = findings.select(to_compact_json("*")).take(MAX_LOGGED_EXAMPLES)
    count = len(examples) if len(examples) < MAX_LOGGED_EXAMPLES else findings.count()
    if count:
        example_lines = "".join(f"\n  {example}" for (example,) in examples)
        logger.warning(
            "%d %s (all are listed in %s), such as:%s",
            count,
            description,
            listed_in,
            example_lines,
        )
    return count
