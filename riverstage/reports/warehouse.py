"""Views of the fact table and row counts for reconciling a load."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from riverstage.domain import FACT_KEY, SECONDS_PER_DAY
from riverstage.functions.numbers import null_to_zero
from riverstage.functions.times import timestamp_literal, add_seconds
from riverstage.ingest.archive import (
    LINE_ORDER,
    filter_archive_files,
    parse_archive,
    station_code_from_file_name,
)
from riverstage.ingest.calendar import join_calendar
from riverstage.ingest.cleaning import (
    REJECTION_REASONS,
    validate_readings,
    get_candidate_stored_keys,
)
from riverstage.operators.joins import join_lookup
from riverstage.scratch import materialize


def denormalize_facts(
    facts: DataFrame, stations: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join the facts with the station and calendar dimensions for use in reporting tools."""
    station_cols = ["code", "name", "river", "region"]
    enriched = join_lookup(
        facts, stations.select("station_id", *station_cols), ["station_id"], ["id"]
    )
    return join_calendar(enriched, calendar).select(
        "id",
        "measured_at",
        "value_cm",
        "grootheid",
        "proces_type",
        *station_cols,
        *calendar.drop("date_id").columns,
    )


def filter_trailing_window(
    facts: DataFrame, as_of: datetime | None = None, days: int = 7
) -> DataFrame:
    """Return the facts from the last ``days`` days up to ``as_of``, both bounds inclusive.

    If ``as_of`` is omitted, the latest stored timestamp is queried first. Either way the bounds
    are literals, so the filter is pushed down and the scan skips older files.
    """
    if as_of is None:
        latest_micros = facts.agg(unix_micros(F.max("measured_at"))).first()[0]
        window_end = timestamp_micros(lit(latest_micros).cast("bigint"))
    else:
        window_end = timestamp_literal(as_of)
    in_window = col("measured_at").between(
        add_seconds(window_end, -days * SECONDS_PER_DAY), window_end
    )
    return facts.filter(in_window).select(
        "id", "station_id", "measured_at", "grootheid", "proces_type", "value_cm"
    )


def count_facts_per_day(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the calendar with ``fact_rows``, the number of facts that reference each day."""
    return calendar.join(facts.groupBy("date_id").count(), "date_id", "left").select(
        *calendar.columns, null_to_zero("count").alias("fact_rows")
    )


def count_warehouse_rows(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Count rows per table, quantity and station in one scan, with ``scope`` giving the grain."""

    def count_struct(
        scope: str, key: Column, row_count: Column, code: Column | None = None
    ) -> Column:
        label = key if scope != "station" else lit(code).cast("string")
        fields = {
            "scope": lit(scope),
            "key": key.cast("string"),
            "item": label,
            "rows": row_count,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def explode_counts(df: DataFrame, *structs: Column) -> DataFrame:
        return df.select(inline(array(*structs)))

    fact_table = lit("fact_measurements")
    station_table = lit("dim_station")
    count = col("count")
    zero = lit(0)
    station_id = col("station_id")
    partial_counts = [
        explode_counts(
            facts.groupBy("station_id", "grootheid").count(),
            count_struct("table", fact_table, count),
            count_struct("quantity", col("grootheid"), count),
            count_struct("station", station_id, count),
        ),
        explode_counts(
            stations,
            count_struct("table", station_table, lit(1)),
            count_struct("station", station_id, zero, col("code")),
        ),
        explode_counts(
            facts.sparkSession.range(1, numPartitions=1),
            count_struct("table", fact_table, zero),
            count_struct("table", station_table, zero),
        ),
    ]
    return (
        reduce(DataFrame.unionByName, partial_counts)
        .groupBy("scope", "key")
        .agg(F.max("item").alias("item"), F.sum("rows").alias("row_count"))
        .filter(col("item").isNotNull())
        .drop("key")
    )


def audit_archive_load(
    lines: DataFrame, facts: DataFrame, stations: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Dry-run the archive load and count each file's lines by outcome, without writing facts.

    Each line is counted once: under its rejection reason, as ``already_stored``, as ``repeated``
    if it duplicates the key of an earlier line, or as ``inserted``.
    """
    validated = validate_readings(parse_archive(lines), stations, calendar, LINE_ORDER)
    key_counts = materialize(
        validated.groupBy("file_name", "reason", *FACT_KEY).count()
    )
    valid = key_counts.filter(col("reason").isNull())
    stored_keys = (
        get_candidate_stored_keys(valid, facts)
        .distinct()
        .withColumn("is_stored", lit(True))
    )
    # A key has one row per file here, and a station has at most one file per quantity.
    in_first_file = col("file_name") == F.min("file_name").over(
        Window.partitionBy(*FACT_KEY)
    )
    is_new = col("is_stored").isNull()
    inserted_count = (is_new & in_first_file).cast("bigint")
    valid_outcomes = (
        valid.join(stored_keys, list(FACT_KEY), "left")
        .withColumn("inserted", inserted_count)
        .withColumn("already_stored", when(~is_new, col("count")))
        .withColumn("repeated", when(is_new, col("count") - col("inserted")))
    )
    rejected_outcomes = key_counts.filter(col("reason").isNotNull()).withColumns(
        {name: when(col("reason") == name, col("count")) for name in REJECTION_REASONS}
    )
    outcome_cols = (*REJECTION_REASONS, "already_stored", "repeated", "inserted")
    return (
        filter_archive_files(lines)
        .select("file_name")
        .unionByName(valid_outcomes, allowMissingColumns=True)
        .unionByName(rejected_outcomes, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            station_code_from_file_name().alias("station_code"),
            null_to_zero(F.sum("count")).alias("data_lines"),
            *[null_to_zero(F.sum(name)).alias(name) for name in outcome_cols],
        )
    )


def summarise_migration(migrated_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Count facts and old-key collisions per station and quantity after a key migration.

    ``migrated_facts`` came from the level-only table and ``new_facts`` were loaded afterwards.
    ``shared_old_key`` counts the facts that would have collided with another quantity under the
    old key.
    """
    # The fact key is unique, so each window partition holds one row per quantity.
    old_key_window = Window.partitionBy(
        *[name for name in FACT_KEY if name != "grootheid"]
    )
    is_shared = F.min("grootheid").over(old_key_window) != F.max("grootheid").over(
        old_key_window
    )
    return (
        migrated_facts.withColumn("is_migrated", lit(True))
        .unionByName(new_facts, allowMissingColumns=True)
        .withColumn("is_shared", is_shared)
        .groupBy("station_id", "grootheid")
        .agg(
            F.count("*").alias("row_count"),
            count_if("is_migrated").alias("backfilled"),
            count_if("is_shared").alias("shared_old_key"),
            F.sum("value_cm").alias("value_sum"),
        )
    )
