"""Decode the service's nested responses and flatten them into raw readings."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from riverstage.domain import LEVEL, LEVEL_DATUM, MEASURED, NO_DATUM
from riverstage.functions.columns import prevent_inlining, case_when
from riverstage.functions.documents import parse_json_object
from riverstage.functions.numbers import null_to_zero
from riverstage.operators.joins import broadcast_limit
from riverstage.scratch import materialize

# Partial schema of a response body: an array of series, each with an array of points.
POINT_FIELDS = """
    Tijdstip: STRING,
    Meetwaarde: STRUCT<Waarde_Numeriek: DOUBLE>,
    WaarnemingMetadata: STRUCT<Kwaliteitswaardecode: STRING, Statuswaarde: STRING>
"""
BODY_FIELDS = """
    WaarnemingenLijst: ARRAY<STRUCT<
        AquoMetadata: STRUCT<
            ProcesType: STRING, Grootheid: STRUCT<Code: STRING>, Hoedanigheid: STRUCT<Code: STRING>
        >,
        MetingenLijst: ARRAY<STRUCT<{point_fields}>>
    >>
"""

MIN_ERROR_STATUS = 400

# In-memory size of a Spark row holding one request id.
REQUEST_ID_BYTES = 16

# Placeholder for a series' missing quantity or datum code.
UNKNOWN_CODE = "?"

# Sort columns that define the delivery order of flattened readings.
POINT_ORDER = ("request_id", "series_no", "point_no")


def select_responses(
    responses: DataFrame, run_kind: str, *quantities: str
) -> DataFrame:
    """Filter responses by run kind and quantity."""
    return responses.filter(
        (col("run_kind") == run_kind) & col("grootheid").isin(*quantities)
    )


def get_latest_attempts(
    responses: DataFrame, key_cols: Sequence[str], stations: DataFrame | None = None
) -> DataFrame:
    """Deduplicate responses by ``key_cols``, keeping the most recently sent request.

    If given, ``stations`` limits the result to the stations in its ``code`` column. Deduplication
    uses only the narrow request columns. Response bodies are not shuffled as long as either the
    ids to drop (normally few) or the ids to keep are small enough to broadcast.
    """
    request_id = col("request_id")
    is_latest = request_id == F.max(request_id).over(Window.partitionBy(*key_cols))
    requests = responses.withColumn("_keep", is_latest)
    if stations is not None:
        codes = (
            stations.select("code", lit(True))
            .distinct()
            .toDF("station_code", "_listed")
        )
        requests = requests.join(codes, "station_code", "left")
        requests = requests.withColumn(
            "_keep", col("_keep") & col("_listed").isNotNull()
        )
    flagged_ids = materialize(requests.select(request_id, "_keep"))
    keep_count, drop_count = flagged_ids.agg(
        count_if("_keep"), count_if(~col("_keep"))
    ).first()
    filter_ids = flagged_ids.filter(col("_keep") == (keep_count < drop_count)).select(
        request_id
    )
    can_broadcast = min(keep_count, drop_count) * REQUEST_ID_BYTES <= broadcast_limit(
        responses.sparkSession
    )
    join_type = "left_semi" if keep_count < drop_count else "left_anti"
    return responses.join(
        filter_ids.hint("broadcast" if can_broadcast else "shuffle_hash"),
        "request_id",
        join_type,
    )


def decode_responses(responses: DataFrame, *, read_points: bool = True) -> DataFrame:
    """Replace ``body`` with the parsed ``series`` and add ``failure``, which is null on success.

    ``failure`` is ``no_answer``, ``http_error`` or ``undecodable``; a failed response has no
    series. Each series has ``proces_type``, ``grootheid``, ``hoedanigheid`` and ``points``.
    With ``read_points=False``, parsing is much faster and points are countable but have no fields.
    """
    body_schema = BODY_FIELDS.format(point_fields=POINT_FIELDS if read_points else "")
    status = col("http_status")
    document = when(status < MIN_ERROR_STATUS, parse_json_object("body", body_schema))
    failure = case_when(
        [
            (status.isNull(), "no_answer"),
            (status >= MIN_ERROR_STATUS, "http_error"),
            (col("_document").isNull(), "undecodable"),
        ]
    )
    series = coalesce(
        transform("_document.WaarnemingenLijst", _build_series_struct), array()
    )
    return (
        responses.withColumn("_document", prevent_inlining(document))
        .withColumns({"failure": failure, "series": series})
        .drop("body", "_document")
    )


def is_accepted_datum(
    datum: Column, accepted_datums: Sequence[str] | None = None
) -> Column:
    """Check whether a datum is accepted; readings with other datums are dropped, never converted.

    By default, the accepted datum is the national datum if the row's ``grootheid`` is a level,
    and "no datum" for any other quantity.
    """
    if accepted_datums is not None:
        return datum.isin(*accepted_datums)
    return datum == when(col("grootheid") == LEVEL, LEVEL_DATUM).otherwise(NO_DATUM)


def process_type(series: Column) -> Column:
    """Return the process type of a series, defaulting to measured (sensor readings)."""
    return coalesce(series["proces_type"], lit(MEASURED))


def count_points(predicate: Callable[[Column], Column] | None = None) -> Column:
    """Count a decoded response's points, optionally only in series matching ``predicate``."""
    series = F.filter("series", predicate) if predicate else col("series")
    return aggregate(
        series,
        lit(0).cast("bigint"),
        lambda acc, x: acc + null_to_zero(array_size(x["points"])),
    )


def with_reading_counts(decoded_df: DataFrame) -> DataFrame:
    """Add counts of the ``readings`` that flattening would produce and the ``measured`` subset."""

    def is_accepted(series: Column) -> Column:
        return is_accepted_datum(series["hoedanigheid"])

    def is_measured(series: Column) -> Column:
        return is_accepted(series) & (process_type(series) == MEASURED)

    counts = {
        "readings": count_points(is_accepted),
        "measured": count_points(is_measured),
    }
    return decoded_df.withColumns(counts)


def flatten_observations(
    decoded_df: DataFrame,
    accepted_datums: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Explode accepted series into one raw reading per point, with its array positions.

    Values are left as received. Station and quantity come from the request, so labels stay
    consistent whatever the service returns. ``carry`` lists extra response columns to keep.
    """
    series, point = col("_series"), col("_point")
    return (
        decoded_df.select("*", posexplode("series").alias("series_no", "_series"))
        .filter(is_accepted_datum(series["hoedanigheid"], accepted_datums))
        .withColumns(
            {
                "proces_type": process_type(series),
                "hoedanigheid": series["hoedanigheid"],
            }
        )
        .select("*", posexplode(series["points"]).alias("point_no", "_point"))
        .select(
            *POINT_ORDER,
            "station_code",
            point["Tijdstip"].alias("ts_text"),
            point["Meetwaarde"]["Waarde_Numeriek"].alias("value_cm"),
            "grootheid",
            "proces_type",
            "hoedanigheid",
            point["WaarnemingMetadata"]["Kwaliteitswaardecode"].alias("quality_code"),
            point["WaarnemingMetadata"]["Statuswaarde"].alias("status"),
            *carry,
        )
    )


def get_failed_responses(decoded_df: DataFrame) -> DataFrame:
    """Return the failed requests with their failure ``reason``."""
    return decoded_df.filter(col("failure").isNotNull()).select(
        "request_id",
        "station_code",
        "grootheid",
        "period_start",
        "period_end",
        "http_status",
        col("failure").alias("reason"),
    )


def _build_series_struct(entry: Column) -> Column:
    metadata = entry["AquoMetadata"]
    return struct(
        metadata["ProcesType"].alias("proces_type"),
        coalesce(metadata["Grootheid"]["Code"], lit(UNKNOWN_CODE)).alias("grootheid"),
        coalesce(metadata["Hoedanigheid"]["Code"], lit(UNKNOWN_CODE)).alias(
            "hoedanigheid"
        ),
        entry["MetingenLijst"].alias("points"),
    )
