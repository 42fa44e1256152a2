"""Queries for API request planning, landed responses and the files exported from them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riverstage.ingest import observations
from riverstage.ingest.requests import plan_backfill, plan_poll
from riverstage.ingest.stations import get_registry_codes
from riverstage.jobs import backfill, discover, fetch
from riverstage.jobs import publish_archive as publishing
from riverstage.plans import sql_parts as sql
from riverstage.reports import documents, responses
from riverstage.scratch import new_scratch_path
from riverstage.sources.tables import Tables

POLL_MOMENT = datetime(2026, 4, 18, 15, tzinfo=UTC)

_REQUEST_BODY = """json_object(
           'Locatie', json_object('Code', code),
           'AquoPlusWaarnemingMetadata', json_object('AquoMetadata', json_object(
               'Compartiment', json_object('Code', 'OW'),
               'Grootheid', json_object('Code', grootheid))),
           'Periode', json_object(
               'Begindatumtijd', strftime(period_start, '%Y-%m-%dT%H:%M:%S.000+00:00'),
               'Einddatumtijd', strftime(period_end, '%Y-%m-%dT%H:%M:%S.000+00:00'))
       )::VARCHAR AS request_body"""


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill requests and their bodies, one per station, quantity and year."""
    return plan_backfill(
        get_registry_codes(Tables(spark, data_dir).station_registry())
    ).drop("run_kind")


BACKFILL_REQUESTS_SQL = f"""
WITH {sql.LISTED}
SELECT code AS station_code, grootheid, make_timestamp(year, 1, 1, 0, 0, 0) AS period_start,
       least(make_timestamp(year, 12, 31, 23, 59, 59), '2026-03-31 23:59:59') AS period_end,
       {_REQUEST_BODY}
FROM (SELECT *, unnest(range(2023, 2027)) AS year
      FROM (SELECT code, unnest(['WATHTE', 'Q']) AS grootheid FROM listed))
"""


def size_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the backfill requests by each series' observed data rate to fit the API's limit."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "plan")
    plan = fetch.size_requests(tables.station_registry(), tables.warehouse, output_dir)
    return plan.drop("run_kind", "request_body")


SIZE_REQUESTS_SQL = f"""
WITH {sql.FACTS},
hours AS (
    SELECT code AS station_code, grootheid, count(*) AS points
    FROM facts JOIN dim_station USING (station_id)
    GROUP BY station_id, code, grootheid, date_trunc('hour', measured_at)),
years AS (
    SELECT station_code, grootheid, period_start AS first_second, period_end AS last_second,
           greatest(max(points), 12) AS hourly_points,
           to_hours(greatest(160000 // hourly_points, 1)) AS span
    FROM ({BACKFILL_REQUESTS_SQL}) LEFT JOIN hours USING (station_code, grootheid)
    GROUP BY 1, 2, 3, 4)
SELECT station_code, grootheid, period_start,
       least(period_start + span - INTERVAL 1 SECOND, last_second) AS period_end, hourly_points,
       (date_diff('hour', period_start, period_end) + 1) * hourly_points AS expected_points
FROM (SELECT *, unnest(generate_series(first_second, last_second, span)) AS period_start FROM years)
"""


def poll_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = POLL_MOMENT
) -> DataFrame:
    """Return the requests for the seven-day level poll and the quantity probes at ``as_of``."""
    return plan_poll(
        get_registry_codes(Tables(spark, data_dir).station_registry()), as_of
    )


POLL_REQUESTS_SQL = f"""
WITH {sql.LISTED}
SELECT if(grootheid = 'WATHTE', 'poll', 'probe') AS run_kind, code AS station_code, grootheid,
       period_end - INTERVAL 168 HOUR AS period_start, period_end,
       {_REQUEST_BODY}
FROM (SELECT code, unnest(['WATHTE', 'Q', 'STROOMV']) AS grootheid,
             TIMESTAMP '{POLL_MOMENT:%Y-%m-%d %H:%M:%S}' AS period_end
      FROM listed)
"""


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed responses to one raw reading per data point in the accepted datum."""
    decoded = observations.decode_responses(Tables(spark, data_dir).responses())
    return observations.flatten_observations(decoded)


FLATTEN_OBSERVATIONS_SQL = f"WITH {sql.POINTS} FROM points"


def backfill_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the level archive of every registered station, and report its coverage."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    return backfill.backfill_levels(
        tables.responses(), tables.station_registry(), output_dir
    )


BACKFILL_LEVELS_SQL = f"""
WITH {sql.LISTED}, {sql.POINTS}, {sql.last_attempts_cte("backfill", "WATHTE", "period_start")}
SELECT code AS station_code, name AS station_name, river,
       coalesce(sum(readings), 0)::BIGINT AS rows_written,
       coalesce(sum(measured), 0)::BIGINT AS actual_meting, 170784::BIGINT AS expected,
       {sql.rounded_ratio("(100 * actual_meting)", "170784")} AS coverage_pct
FROM listed LEFT JOIN attempts ON attempts.station_code = code GROUP BY code, name, river
"""


def backfill_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the discharge archive of every requested station, and report period and row counts."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    return backfill.backfill_discharge(
        tables.responses(), tables.station_registry(), output_dir
    )


BACKFILL_DISCHARGE_SQL = f"""
WITH {sql.LISTED}, {sql.POINTS}, {sql.last_attempts_cte("backfill", "Q", "period_start")}
SELECT station_code, if(code IS NULL, station_code, listed.name) AS name,
       if(code IS NULL, '?', listed.river) AS river, count(*) AS periods,
       count(*) FILTER (document IS NULL) AS periods_failed, sum(readings)::BIGINT AS rows_written,
       CASE WHEN rows_written > 0 THEN station_code || '_debiet_3y.csv' END AS archive_name
FROM attempts LEFT JOIN listed ON station_code = code
GROUP BY station_code, code, listed.name, listed.river
"""


def weekly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each date's seven-day level poll as a snapshot, and count its rows per station."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "snapshot")
    return backfill.weekly_snapshot(
        tables.responses(), tables.station_registry(), output_dir
    )


WEEKLY_SNAPSHOT_SQL = f"""
WITH {sql.LISTED}, {sql.POINTS}, {sql.last_attempts_cte("poll", "WATHTE", "period_end")},
runs AS (SELECT max(period_end) AS run FROM attempts GROUP BY period_end::DATE)
SELECT run::DATE AS snapshot_date, code, name, coalesce(readings, 0) AS row_count,
       row_count > 0 AS successful
FROM (SELECT code, name, unnest((SELECT list(run) FROM runs)) AS run FROM listed)
LEFT JOIN attempts ON station_code = code AND period_end = run
"""


def publish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all archives and snapshots, publish them as plain files, and return the manifest."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "publication")
    for job in (
        backfill.backfill_levels,
        backfill.backfill_discharge,
        backfill.weekly_snapshot,
    ):
        job(tables.responses(), tables.station_registry(), output_dir)
    return publishing.publish_archive(spark, output_dir).drop("path")


def _files(
    kind: str, attempts_cte: str, name: str, station_expr: str, condition: str
) -> str:
    return f"""(
    WITH {attempts_cte}
    SELECT '{kind}' AS kind, {name} AS file_name, {station_expr} AS station_code,
           sum(readings)::BIGINT AS row_count, max(request_id) AS last_request_id
    FROM attempts WHERE readings > 0 AND {condition} GROUP BY ALL)"""


_IS_LISTED = "attempts.station_code IN (SELECT code FROM listed)"
_IS_LAST_RUN = (
    "period_end IN (SELECT max(period_end) FROM attempts GROUP BY period_end::DATE)"
)

PUBLISH_ARCHIVE_SQL = f"WITH {sql.LISTED}, {sql.POINTS} " + " UNION ALL ".join(
    [
        _files(
            "level",
            sql.last_attempts_cte("backfill", "WATHTE", "period_start"),
            "station_code || '_3y.csv'",
            "station_code",
            _IS_LISTED,
        ),
        _files(
            "discharge",
            sql.last_attempts_cte("backfill", "Q", "period_start"),
            "station_code || '_debiet_3y.csv'",
            "station_code",
            "true",
        ),
        _files(
            "snapshot",
            sql.last_attempts_cte("poll", "WATHTE", "period_end"),
            "strftime(period_end, 'water_levels_7days_%Y-%m-%d.csv')",
            "NULL",
            f"{_IS_LISTED} AND {_IS_LAST_RUN}",
        ),
    ]
)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempted, successful and failed stations and the rows fetched per poll run."""
    tables = Tables(spark, data_dir)
    return responses.summarise_ingest_runs(
        tables.responses(), tables.station_registry()
    )


INGEST_SUMMARY_SQL = f"""
WITH {sql.LISTED}, {sql.POINTS}, {sql.last_attempts_cte("poll", "WATHTE", "period_end")}
SELECT period_end, attempted, successful, attempted - successful AS failed, total_rows
FROM (SELECT period_end, (SELECT count(*) FROM listed) AS attempted,
             count(code) FILTER (readings > 0) AS successful,
             sum(if(code IS NULL, 0, readings))::BIGINT AS total_rows
      FROM attempts LEFT JOIN listed ON station_code = code GROUP BY period_end)
"""


def discover_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which registered stations publish discharge or flow speed, based on their probes."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "discovery")
    return discover.discover_quantities(
        tables.responses(), tables.station_registry(), output_dir
    )


DISCOVER_QUANTITIES_SQL = f"""
WITH {sql.LISTED}, {sql.POINTS},
probes AS (
    SELECT station_code AS code, grootheid, max(request_id) AS probe
    FROM responses WHERE run_kind = 'probe' GROUP BY ALL)
SELECT code, grootheid, EXISTS (FROM series WHERE request_id = probe AND size > 0) AS has_data
FROM (SELECT code, unnest(['Q', 'STROOMV']) AS grootheid FROM listed)
LEFT JOIN probes USING (code, grootheid)
"""


def inspect_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series in every landed response, to help diagnose unusual row counts."""
    return responses.inspect_responses(Tables(spark, data_dir).responses())


INSPECT_RESPONSES_SQL = f"""
WITH {sql.POINTS}
SELECT request_id, series_no, station_code, false AS failed,
       coalesce(own_type, '(field not present)') AS proces_type,
       coalesce(own_code, '?') AS grootheid, coalesce(hoedanigheid, '?') AS hoedanigheid,
       size AS points, count(*) OVER (PARTITION BY request_id) AS series_total,
       (sum(size) OVER (PARTITION BY request_id))::BIGINT AS points_total
FROM series
UNION ALL
SELECT request_id, -1, station_code, document IS NULL, NULL, NULL, NULL, 0, 0, 0
FROM responses ANTI JOIN series USING (request_id)
"""


def response_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON types of each field in the landed responses, to detect schema drift."""
    return documents.count_response_field_types(Tables(spark, data_dir).responses())


RESPONSE_FIELD_TYPES_SQL = """
WITH RECURSIVE layout(parent, step, expected_type) AS (VALUES
    ('$', '.WaarnemingenLijst', 'array'), ('.WaarnemingenLijst', '[*]', 'object'),
    ('.WaarnemingenLijst[*]', '.AquoMetadata', 'object'),
    ('.AquoMetadata', '.ProcesType', 'string'),
    ('.AquoMetadata', '.Grootheid', 'object'), ('.Grootheid', '.Code', 'string'),
    ('.AquoMetadata', '.Hoedanigheid', 'object'), ('.Hoedanigheid', '.Code', 'string'),
    ('.WaarnemingenLijst[*]', '.MetingenLijst', 'array'), ('.MetingenLijst', '[*]', 'object'),
    ('.MetingenLijst[*]', '.Tijdstip', 'string'),
    ('.MetingenLijst[*]', '.Meetwaarde', 'object'), ('.Meetwaarde', '.Waarde_Numeriek', 'number'),
    ('.MetingenLijst[*]', '.WaarnemingMetadata', 'object'),
    ('.WaarnemingMetadata', '.Kwaliteitswaardecode', 'string'),
    ('.WaarnemingMetadata', '.Statuswaarde', 'string')),
found(request_id, path, expected_type, item) AS (
    SELECT request_id, '$', 'object', try_cast(body AS JSON)
    FROM api_responses WHERE http_status < 400
    UNION ALL
    SELECT request_id, path || step, layout.expected_type,
           unnest(if(step = '[*]', json_extract(item, '$[*]'), [json_extract(item, '$' || step)]))
    FROM found JOIN layout ON ends_with(path, parent)
    WHERE lower(json_type(item)) = found.expected_type)
SELECT path, expected_type, CASE
           WHEN item IS NULL THEN 'missing'
           WHEN json_type(item) = 'VARCHAR' THEN 'string'
           WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(json_type(item)) END AS found_type,
       count(*) AS occurrences, count(DISTINCT request_id) AS responses,
       min(request_id) AS first_request_id
FROM found WHERE path <> '$' GROUP BY 1, 2, 3
"""


def poll_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations whose poll returned unusually many or few points, with a breakdown."""
    return responses.detect_poll_count_anomalies(Tables(spark, data_dir).responses())


POLL_COUNT_ANOMALIES_SQL = f"""
WITH {sql.POINTS}, {sql.last_attempts_cte("poll", "WATHTE", "period_end")},
counts AS (
    SELECT period_end, attempts.station_code, coalesce(sum(size), 0)::BIGINT AS points,
           count(series_no) AS series_count,
           coalesce(sum(size) FILTER (own_type = 'verwachting'), 0)::BIGINT AS forecast_points,
           coalesce(sum(size) FILTER (hoedanigheid IS DISTINCT FROM 'NAP'), 0)::BIGINT
               AS other_datum_points
    FROM attempts LEFT JOIN series USING (request_id) WHERE document IS NOT NULL GROUP BY ALL)
SELECT period_end, station_code, points,
       median(points) OVER (PARTITION BY period_end) AS usual_points,
       series_count, forecast_points, other_datum_points
FROM counts QUALIFY abs(points - usual_points) > usual_points / 4
"""
