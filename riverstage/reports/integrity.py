"""Integrity checks for the stored star schema, and reconciliation with the CSV archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    min_by,
    struct,
    when,
)

from riverstage.domain import FACT_KEY, NO_DATA_THRESHOLD
from riverstage.functions.columns import (
    explode_literals,
    case_when,
    is_filled,
    matching_condition_names,
)
from riverstage.functions.numbers import null_to_zero
from riverstage.functions.times import date_key, utc_date
from riverstage.ingest.archive import LINE_ORDER, parse_archive
from riverstage.ingest.calendar import join_calendar
from riverstage.ingest.cleaning import normalise_readings, validate_readings
from riverstage.ingest.observations import is_accepted_datum
from riverstage.ingest.stations import REQUIRED_FIELDS
from riverstage.operators.dedup import first_per_key
from riverstage.operators.joins import join_lookup
from riverstage.scratch import materialize

FACT_RULES = (
    "repeated_key",
    "unknown_station",
    "outside_calendar",
    "wrong_date",
    "sentinel_value",
    "wrong_datum",
)
STATION_RULES = ("repeated_code", "missing_field")
RECONCILIATION_OUTCOMES = ("same_value", "other_value", "archive_only", "stored_only")


def repeated_keys(facts: DataFrame) -> DataFrame:
    """The fact keys that occur more than once, with their number of ``copies``."""
    return (
        facts.groupBy(*FACT_KEY)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def find_rule_violations(
    facts: DataFrame, stations: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per fact or station and violated ``rule``. Station ids go in ``id``."""
    return _find_fact_violations(facts, stations, calendar).unionByName(
        _find_station_violations(stations), allowMissingColumns=True
    )


def summarise_rule_violations(
    violations: DataFrame, facts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Report rows checked, violation count and lowest violating id per rule, even if it passes."""

    def count_checked_rows(df: DataFrame, rules: tuple[str, ...]) -> DataFrame:
        return df.agg(count("*").alias("rows_checked")).withColumn(
            "rule", explode_literals(rules)
        )

    violation_counts = violations.groupBy("rule").agg(
        count("*").alias("n"), F.min("id").alias("first_id")
    )
    return (
        count_checked_rows(facts, FACT_RULES)
        .unionByName(count_checked_rows(stations, STATION_RULES))
        .join(violation_counts, "rule", "left")
        .select(
            "rule", "rows_checked", null_to_zero("n").alias("violations"), "first_id"
        )
    )


def reconcile_with_archive(
    lines: DataFrame, facts: DataFrame, stations: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count the ``keys`` per station, quantity and outcome in ``RECONCILIATION_OUTCOMES``.

    For each key, the first valid archive line is compared with the first stored fact. Each value
    mismatch gets a separate row, with the key and both values in ``difference``.
    """
    validated = validate_readings(parse_archive(lines), stations, calendar, LINE_ORDER)
    readings = normalise_readings(validated, LINE_ORDER).select(
        *FACT_KEY, *LINE_ORDER, col("value_cm").alias("archive_cm")
    )
    archived = first_per_key(readings, FACT_KEY, LINE_ORDER)
    stored = facts.groupBy(*FACT_KEY).agg(
        F.min("id").alias("id"), min_by("value_cm", "id").alias("stored_cm")
    )
    outcome = case_when(
        [
            (col("id").isNull(), "archive_only"),
            (col("line_no").isNull(), "stored_only"),
            (col("archive_cm").eqNullSafe(col("stored_cm")), "same_value"),
        ]
    ).otherwise("other_value")
    mismatch_detail = struct(
        "measured_at", "proces_type", "stored_cm", "archive_cm", "id", *LINE_ORDER
    )
    return (
        archived.join(stored, list(FACT_KEY), "full")
        .withColumns(
            {
                "outcome": outcome,
                "difference": when(outcome == "other_value", mismatch_detail),
            }
        )
        .groupBy("station_id", "grootheid", "outcome", "difference")
        .agg(count("*").alias("keys"))
    )


def outcome_aggregates() -> list[Column]:
    """Return aggregates that pivot ``reconcile_with_archive`` rows into one column per outcome."""
    key_counts = {
        name: when(col("outcome") == name, col("keys"))
        for name in RECONCILIATION_OUTCOMES
    }
    return [
        null_to_zero(F.sum(key_count)).alias(name)
        for name, key_count in key_counts.items()
    ]


def compute_fact_control_totals(facts: DataFrame) -> DataFrame:
    """Compute control totals per series and UTC year, which any fact table rewrite must preserve."""
    year = F.year(utc_date("measured_at")).alias("year")
    return facts.groupBy("station_id", "grootheid", "proces_type", year).agg(
        count("*").alias("row_count"),
        count_if(col("value_cm").isNull()).alias("null_values"),
        F.sum("value_cm").alias("value_sum"),
        F.min("measured_at").alias("first_at"),
        F.max("measured_at").alias("last_at"),
    )


def _find_fact_violations(
    facts: DataFrame, stations: DataFrame, calendar: DataFrame
) -> DataFrame:
    known_stations = stations.select(
        "station_id", lit(True).alias("is_known")
    ).distinct()
    flagged = join_lookup(
        facts, materialize(repeated_keys(facts)), FACT_KEY, ["id"], "left"
    )
    flagged = join_lookup(flagged, known_stations, ["station_id"], ["id"], "left")
    violation_conditions = (
        col("copies").isNotNull(),
        col("is_known").isNull(),
        col("full_date").isNull(),
        col("date_id") != date_key(utc_date("measured_at")),
        col("value_cm") >= NO_DATA_THRESHOLD,
        ~is_accepted_datum(col("hoedanigheid")).eqNullSafe(True),
    )
    violated_rules = matching_condition_names(
        dict(zip(FACT_RULES, violation_conditions, strict=True))
    )
    with_dates = join_calendar(flagged, calendar.select("date_id", "full_date"), "left")
    return with_dates.select(explode(violated_rules).alias("rule"), *facts.columns)


def _find_station_violations(stations: DataFrame) -> DataFrame:
    violation_conditions = (col("count") > 1, ~least(*map(is_filled, REQUIRED_FIELDS)))
    violated_rules = matching_condition_names(
        dict(zip(STATION_RULES, violation_conditions, strict=True))
    )
    return stations.join(stations.groupBy("code").count(), "code", "left").select(
        explode(violated_rules).alias("rule"),
        col("station_id").alias("id"),
        *REQUIRED_FIELDS
    )
