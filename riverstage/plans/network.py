"""Queries over the station network: topology, proximity and level propagation."""

from pyspark.sql import DataFrame, SparkSession

from riverstage.jobs import publish
from riverstage.plans import sql_parts as sql
from riverstage.reports import lists, network
from riverstage.reports.thresholds import summarise_daily_high_levels
from riverstage.scratch import new_scratch_path
from riverstage.sources.tables import Tables


def link_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, self-referencing and bidirectional links, and links to unknown stations."""
    tables = Tables(spark, data_dir)
    return lists.find_link_problems(tables.station_links(), tables.stations())


LINK_PROBLEMS_SQL = """
SELECT *, 'repeated' AS problem FROM station_links GROUP BY ALL HAVING count(*) > 1
UNION SELECT *, 'to_itself' FROM station_links WHERE upstream_code = downstream_code
UNION SELECT *, 'in_both_directions'
      FROM (FROM station_links INTERSECT SELECT downstream_code, upstream_code FROM station_links)
      WHERE upstream_code <> downstream_code
UNION SELECT *, 'unknown_upstream' FROM station_links ANTI JOIN dim_station ON code = upstream_code
UNION SELECT *, 'unknown_downstream'
      FROM station_links ANTI JOIN dim_station ON code = downstream_code
"""


def downstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stations reachable downstream of each station, with the minimum hop count."""
    return network.compute_downstream_reachability(
        Tables(spark, data_dir).station_links()
    )


DOWNSTREAM_REACH_SQL = """
WITH RECURSIVE walks(origin, target, hops) AS (
    SELECT upstream_code, downstream_code, 1 FROM station_links
    UNION
    SELECT origin, downstream_code, hops + 1 FROM walks JOIN station_links ON upstream_code = target
    WHERE hops < (SELECT count(*) FROM station_links))
SELECT origin AS upstream_code, target AS downstream_code, min(hops) AS hops
FROM walks WHERE origin <> target GROUP BY origin, target
"""


def alarm_reference_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station at or upstream of each station that has official alarm heights."""
    tables = Tables(spark, data_dir)
    return network.find_alarm_reference_stations(
        tables.stations(), tables.station_links(), tables.alarm_levels()
    )


ALARM_REFERENCE_STATION_SQL = f"""
WITH candidates AS (
    FROM (FROM ({DOWNSTREAM_REACH_SQL}) UNION ALL SELECT code, code, 0 FROM dim_station)
    WHERE upstream_code IN (
        SELECT code FROM dim_station JOIN alarm_levels USING (code) WHERE threshold_cm IS NOT NULL))
SELECT code, upstream_code AS reference_code, hops
FROM dim_station LEFT JOIN candidates ON downstream_code = code
QUALIFY row_number() OVER (PARTITION BY code ORDER BY hops, upstream_code) = 1
"""


def river_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's river system (connected component) and the system's exceedance days."""
    tables = Tables(spark, data_dir)
    daily_high_df = summarise_daily_high_levels(tables.facts(), tables.stations())
    return network.summarise_river_systems(
        daily_high_df, tables.stations(), tables.station_links()
    )


RIVER_SYSTEMS_SQL = f"""
WITH RECURSIVE {sql.LEVELS},
neighbours(here, there) AS (
    FROM station_links UNION SELECT downstream_code, upstream_code FROM station_links),
joined(origin, code) AS (
    SELECT code, code FROM dim_station
    UNION SELECT origin, there FROM joined JOIN neighbours ON here = code),
members AS (
    SELECT code, min(origin) AS system_code, count(*) AS system_stations
    FROM joined SEMI JOIN dim_station USING (code) GROUP BY code),
high_water AS (
    SELECT system_code, {sql.DAYS_ABOVE} AS system_days_above
    FROM members LEFT JOIN levels USING (code) GROUP BY system_code)
FROM members JOIN high_water USING (system_code)
"""


def nearby_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stations within five kilometres of each other."""
    return network.find_nearby_stations(Tables(spark, data_dir).stations())


NEARBY_STATIONS_SQL = """
WITH placed AS (SELECT code, river, radians(lat) AS lat, radians(lon) AS lon FROM dim_station)
SELECT a.code AS code_a, b.code AS code_b,
       2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) AS distance_km,
       coalesce(a.river = b.river, false) AS same_river
FROM placed a JOIN placed b ON a.code < b.code WHERE distance_km <= 5
"""


def weir_level_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the difference between each weir's upstream and downstream levels by month."""
    tables = Tables(spark, data_dir)
    return network.compute_weir_level_difference(tables.facts(), tables.stations())


WEIR_LEVEL_DIFFERENCE_SQL = f"""
WITH {sql.LEVELS},
differences AS (
    SELECT a.code[:-7] AS weir, a.month, (a.value_cm - b.value_cm)::DECIMAL(19,3) AS cm
    FROM valued a
    JOIN valued b ON b.code = a.code[:-7] || '.beneden' AND b.measured_at = a.measured_at
    WHERE ends_with(a.code, '.boven'))
SELECT weir, month, count(*) AS pairs, {sql.mean("cm")} AS avg_difference_cm,
       min(cm) AS min_difference_cm, max(cm) AS max_difference_cm
FROM differences GROUP BY weir, month
"""


def _lag_correlations_sql(max_lag_hours: int) -> str:
    return f"""
WITH {sql.LEVELS},
hourly AS (
    SELECT code, date_trunc('hour', measured_at) AS hour, avg(value_cm) AS level
    FROM valued WHERE quality_code = 0 GROUP BY ALL),
lags AS (
    SELECT *, unnest(range({max_lag_hours + 1}))::INT AS lag_hours
    FROM (SELECT DISTINCT * FROM station_links WHERE upstream_code <> downstream_code)),
shifted AS MATERIALIZED (
    SELECT lags.*, hour + to_hours(lag_hours) AS hour, level
    FROM lags JOIN hourly ON code = upstream_code),
fits AS (
    SELECT upstream_code, downstream_code, lag_hours, corr(u.level, d.level) AS correlation,
           count(*) AS matched_hours
    FROM shifted u JOIN hourly d ON d.code = downstream_code AND d.hour = u.hour
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(u.level) < max(u.level) AND min(d.level) < max(d.level))
FROM fits"""


def propagation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in hours for a level change to reach each station's downstream neighbour."""
    tables = Tables(spark, data_dir)
    return network.estimate_propagation_lag(
        tables.facts(), tables.stations(), tables.station_links()
    )


PROPAGATION_LAG_SQL = f"""{_lag_correlations_sql(24)} QUALIFY row_number() OVER (
    PARTITION BY upstream_code, downstream_code ORDER BY round(correlation, 9) DESC, lag_hours) = 1
"""


def lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's level with its upstream neighbour's at hourly lags up to a week."""
    tables = Tables(spark, data_dir)
    return network.compute_lag_correlations(
        tables.facts(), tables.stations(), tables.station_links()
    )


LAG_PROFILE_SQL = _lag_correlations_sql(7 * 24)


def flood_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flood crest with its wave ID, travel time and the wave's station count."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "waves")
    return publish.publish_flood_waves(
        tables.warehouse, tables.station_links(), output_path
    )


FLOOD_WAVES_SQL = f"""
WITH RECURSIVE {sql.LEVELS},
high AS MATERIALIZED (
    SELECT id, station_id, code, measured_at, value_cm, epoch_us(measured_at) AS micros
    FROM valued WHERE quality_code = 0 AND value_cm > licht_verhoogd),
crests AS MATERIALIZED (
    FROM high QUALIFY (value_cm, -micros, -id) = max((value_cm, -micros, -id)) OVER (
        PARTITION BY station_id ORDER BY measured_at
        RANGE BETWEEN INTERVAL 72 HOUR PRECEDING AND INTERVAL 72 HOUR FOLLOWING)),
joins AS MATERIALIZED (
    SELECT unnest([a.id, b.id]) AS here, unnest([b.id, a.id]) AS there
    FROM crests a JOIN station_links ON upstream_code = a.code
    JOIN crests b ON b.code = downstream_code
    WHERE b.measured_at BETWEEN a.measured_at AND a.measured_at + INTERVAL 48 HOUR),
reached(id, other) AS (
    SELECT id, id FROM crests UNION SELECT id, there FROM reached JOIN joins ON here = other)
SELECT c.id, c.code, c.measured_at, c.value_cm, first(o.id ORDER BY o.micros, o.id) AS wave_id,
       (c.micros - min(o.micros)) / 3600e6 AS travel_hours,
       count(DISTINCT o.station_id) AS wave_stations
FROM crests c JOIN reached r ON r.id = c.id JOIN crests o ON o.id = other
GROUP BY c.id, c.code, c.measured_at, c.value_cm, c.micros
"""


def derive_alarm_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarm heights per station: official, or matched to upstream exceedance frequency."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "alarms")
    alarms_df = tables.alarm_levels()
    links_df = tables.station_links()
    return publish.publish_alarm_heights(
        alarms_df, links_df, tables.warehouse, output_path
    )


DERIVE_ALARM_HEIGHTS_SQL = f"""
WITH {sql.LEVELS},
heights AS (
    SELECT code, alarm, min(threshold_cm) FILTER (season IS NULL) AS official_cm
    FROM (SELECT code, unnest(['yellow', 'orange', 'red']) AS alarm FROM dim_station)
    LEFT JOIN alarm_levels USING (code, alarm) GROUP BY code, alarm),
nearest AS (
    SELECT own.code, own.alarm, other.code AS reference_code, other.official_cm AS reference_cm
    FROM heights own JOIN ({DOWNSTREAM_REACH_SQL}) ON downstream_code = own.code
    JOIN heights other ON other.code = upstream_code AND other.alarm = own.alarm
    WHERE own.official_cm IS NULL AND other.official_cm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY own.code, own.alarm ORDER BY hops, other.code) = 1),
peaks AS (
    SELECT code, full_date, max(value_cm) AS peak FROM valued WHERE quality_code = 0 GROUP BY ALL),
shared AS (
    SELECT n.code, alarm, count(*) AS days, count(*) FILTER (theirs.peak >= reference_cm) AS k,
           list(ours.peak ORDER BY ours.peak DESC) AS highest
    FROM nearest n JOIN peaks ours USING (code)
    JOIN peaks theirs ON theirs.code = reference_code AND theirs.full_date = ours.full_date
    GROUP BY n.code, alarm)
SELECT code, alarm,
       if(official_cm IS NOT NULL, 'official', if(k > 0, 'illustrative', 'none')) AS source,
       coalesce(official_cm, highest[k])::DECIMAL(18,3) AS threshold_cm, reference_code,
       if(reference_code IS NULL, NULL, coalesce(days, 0)) AS shared_days,
       if(reference_code IS NULL, NULL, coalesce(k, 0)) AS reference_days
FROM heights LEFT JOIN nearest USING (code, alarm) LEFT JOIN shared USING (code, alarm)
"""
