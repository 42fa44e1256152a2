"""Shared SQL fragments for the DuckDB reference queries. Timestamps are naive UTC."""


def utc(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def instant(text: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp with a time zone, or yields null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    parsed = utc(f"try_cast({text} AS TIMESTAMPTZ)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END"


def rounded_ratio(numerator: str, denominator: str, decimals: int = 1) -> str:
    """Return SQL for a ratio of integers, rounded half away from zero in integer arithmetic."""
    scaled = f"(2 * abs({numerator}) * {10**decimals} + {denominator}) // (2 * {denominator})"
    return f"(sign({numerator}) * ({scaled}))::DOUBLE / {10**decimals}"


def mean(column: str = "value_cm") -> str:
    """Return SQL for the exact mean of a three-decimal column, rounded to one decimal."""
    return rounded_ratio(
        f"(sum({column}) * 1000)::HUGEINT", f"(1000 * count({column}))"
    )


def season(date_expr: str) -> str:
    """Return SQL that maps a date to its season name."""
    return f"['winter', 'spring', 'summer', 'autumn'][month({date_expr}) % 12 // 3 + 1]"


def json_object(schema: str) -> str:
    """Return SQL that parses ``body`` with ``schema``, or yields null if not a JSON object."""
    return f"""CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
        THEN from_json(body, '{schema}') END"""


def calendar(end_date: str = "2026-12-31") -> str:
    """Build the ``calendar`` CTE: the calendar dimension from 2023 through ``end_date``."""
    return f"""calendar AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date, year(d)::INT AS year,
           month(d)::INT AS month, week(d)::INT AS week, isodow(d)::INT AS day_of_week,
           {season("d")} AS season
    FROM generate_series(DATE '2023-01-01', DATE '{end_date}', INTERVAL 1 DAY) AS days(d))"""


def first_readings_cte(source: str, order_by: str) -> str:
    """Build the ``winners`` CTE: the first valid ``source`` reading per fact key, normalised."""
    return f"""timed AS (SELECT *, {instant("ts_text")} AS measured_at FROM {source}),
winners AS (
    SELECT * REPLACE (
        CASE WHEN try_cast(value_cm AS DOUBLE) < 999999 AND value_cm::VARCHAR !~ '.*[^!-~].*'
             THEN try_cast(value_cm::VARCHAR AS DECIMAL(18,3)) END AS value_cm,
        CASE WHEN try_cast(quality_code AS DOUBLE) % 1 = 0
             THEN try_cast(quality_code AS SMALLINT) END AS quality_code)
    FROM timed
    WHERE year(measured_at) BETWEEN 2023 AND 2026
      AND grootheid IS NOT NULL AND proces_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_code, measured_at, proces_type, grootheid ORDER BY {order_by}) = 1)"""


def inserted(source: str, order_by: str) -> str:
    """Build the ``inserted`` CTE: the fact rows that loading ``source`` adds to the warehouse."""
    return f"""{FACTS}, {first_readings_cte(source, order_by)},
inserted AS (
    SELECT station_id, strftime(measured_at, '%Y%m%d')::INT AS date_id, measured_at, value_cm,
           grootheid, proces_type, hoedanigheid, quality_code, status
    FROM (FROM winners JOIN dim_station ON code = station_code)
    ANTI JOIN facts USING (station_id, measured_at, proces_type, grootheid))"""


def last_attempts_cte(run_kind: str, quantity: str, key: str) -> str:
    """Build the ``attempts`` CTE: the latest response per station and ``key``.

    Each row includes the response's counts of accepted and measured readings.
    """
    return f"""attempts AS (
    SELECT r.*,
           (SELECT count(*) FROM points p WHERE p.request_id = r.request_id) AS readings,
           (SELECT count(*) FROM points p
            WHERE p.request_id = r.request_id AND proces_type = 'meting') AS measured
    FROM responses r
    WHERE run_kind = '{run_kind}' AND grootheid = '{quantity}'
    QUALIFY request_id = max(request_id) OVER (PARTITION BY station_code, {key}))"""


ACCEPTED_DATUM = "hoedanigheid = CASE grootheid WHEN 'WATHTE' THEN 'NAP' ELSE 'NVT' END"
ACCEPTED_POLLS = f"(FROM polled_readings WHERE {ACCEPTED_DATUM})"
PEAK = "round(max(value_cm), 1)::DOUBLE"
DAYS_ABOVE = "count(DISTINCT full_date) FILTER (value_cm > licht_verhoogd)"

FACTS = f"""facts AS (
    SELECT *, measured_at::DATE AS full_date, year(measured_at)::INT AS year,
           strftime(measured_at, '%Y-%m') AS month
    FROM (SELECT * REPLACE ({utc("measured_at")} AS measured_at) FROM fact_measurements))"""

LEVELS = f"""{FACTS},
measured AS (FROM facts JOIN dim_station USING (station_id) WHERE proces_type = 'meting'),
levels AS (FROM measured WHERE grootheid = 'WATHTE'),
valued AS (FROM levels WHERE value_cm IS NOT NULL)"""

LISTED = """listed AS (
    FROM station_registry WHERE code <> ''
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY code))"""

POLLED = f"""polled AS (
    SELECT * REPLACE ({utc("polled_at")} AS polled_at), {instant("ts_text")} AS measured_at,
           CASE WHEN value_cm < 999999 AND NOT isnan(value_cm) THEN value_cm END AS value
    FROM polled_readings)"""

_RESPONSE = """{"WaarnemingenLijst": [{
    "AquoMetadata": {"ProcesType": "VARCHAR", "Grootheid": {"Code": "VARCHAR"},
                     "Hoedanigheid": {"Code": "VARCHAR"}},
    "MetingenLijst": [{"Tijdstip": "VARCHAR", "Meetwaarde": {"Waarde_Numeriek": "DOUBLE"},
        "WaarnemingMetadata": {"Kwaliteitswaardecode": "VARCHAR", "Statuswaarde": "VARCHAR"}}]}]}"""

POINTS = f"""responses AS (
    SELECT * REPLACE ({utc("period_start")} AS period_start, {utc("period_end")} AS period_end),
           CASE WHEN http_status < 400 THEN {json_object(_RESPONSE)} END AS document
    FROM api_responses),
series AS (
    SELECT request_id, station_code, grootheid, series_no::INT AS series_no,
           entry.AquoMetadata.ProcesType AS own_type, entry.AquoMetadata.Grootheid.Code AS own_code,
           entry.AquoMetadata.Hoedanigheid.Code AS hoedanigheid, entry.MetingenLijst AS list,
           coalesce(len(entry.MetingenLijst), 0) AS size
    FROM (SELECT request_id, station_code, grootheid, unnest(document.WaarnemingenLijst) AS entry,
                 generate_subscripts(document.WaarnemingenLijst, 1) - 1 AS series_no
          FROM responses)),
points AS (
    SELECT request_id, series_no, point_no::INT AS point_no, station_code,
           point.Tijdstip AS ts_text, point.Meetwaarde.Waarde_Numeriek AS value_cm, grootheid,
           coalesce(own_type, 'meting') AS proces_type, hoedanigheid,
           point.WaarnemingMetadata.Kwaliteitswaardecode AS quality_code,
           point.WaarnemingMetadata.Statuswaarde AS status
    FROM (SELECT * EXCLUDE (list), unnest(list) AS point,
                 generate_subscripts(list, 1) - 1 AS point_no
          FROM series WHERE {ACCEPTED_DATUM}))"""

_PAGE = """{"LocatieLijst": [
    {"Code": "VARCHAR", "Naam": "VARCHAR", "Lat": "DOUBLE", "Lon": "DOUBLE"}]}"""

LOCATIONS = f"""locations AS (
    SELECT page_no, entry_no::INT AS entry_no, entry.Code AS code, entry.Naam AS name,
           entry.Lat AS lat, entry.Lon AS lon
    FROM (SELECT page_no, unnest(page.LocatieLijst) AS entry,
                 generate_subscripts(page.LocatieLijst, 1) - 1 AS entry_no
          FROM (SELECT page_no, {json_object(_PAGE)} AS page FROM location_pages))),
located AS (FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL)"""

ARCHIVE = r"""lines AS (
    SELECT *, regexp_replace(file_name, '(_debiet|_stroomv)?_3y\.csv$', '') AS station_code,
           [nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM archive_lines WHERE ends_with(file_name, '_3y.csv')),
archive AS (
    SELECT file_name, line_no, station_code,
           cells[list_position(header, 'timestamp')] AS ts_text,
           cells[list_position(header, 'value_cm')] AS value_cm,
           CASE WHEN list_contains(header, 'grootheid')
                THEN cells[list_position(header, 'grootheid')] ELSE 'WATHTE' END AS grootheid,
           cells[list_position(header, 'proces_type')] AS proces_type,
           cells[list_position(header, 'hoedanigheid')] AS hoedanigheid,
           cells[list_position(header, 'quality_code')] AS quality_code,
           cells[list_position(header, 'status')] AS status
    FROM lines
    LEFT JOIN (SELECT file_name, cells AS header FROM lines WHERE line_no = 1) USING (file_name)
    WHERE line_no > 1 AND line_text <> '')"""
