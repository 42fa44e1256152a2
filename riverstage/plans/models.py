"""Queries that fit models to the stored time series."""

from pyspark.sql import DataFrame, SparkSession

from riverstage.models import correction, exceedance, rating, regimes
from riverstage.plans import sql_parts as sql
from riverstage.sources.tables import Tables


def rating_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's discharge as a quadratic function of its level."""
    tables = Tables(spark, data_dir)
    return rating.rating_curves(tables.facts(), tables.stations())


def forecast_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear level forecast correction per station and evaluate it on a later test period."""
    tables = Tables(spark, data_dir)
    return correction.forecast_correction(tables.facts(), tables.stations())


FORECAST_CORRECTION_SQL = f"""
WITH {sql.FACTS},
good AS (FROM facts WHERE grootheid = 'WATHTE' AND quality_code = 0 AND value_cm IS NOT NULL),
pairs AS (
    SELECT station_id, f.year < 2025 AS trains, f.value_cm::DOUBLE AS x, m.value_cm::DOUBLE AS y
    FROM good f JOIN good m USING (station_id, measured_at)
    WHERE f.proces_type = 'verwachting' AND m.proces_type = 'meting'),
fits AS (
    SELECT station_id, count(*) AS train_pairs, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM pairs WHERE trains GROUP BY station_id HAVING count(*) >= 30 AND min(x) < max(x))
SELECT code, train_pairs, count(x) AS test_pairs, slope, intercept, avg(abs(x - y)) AS mae_raw,
       avg(abs(intercept + slope * x - y)) AS mae_corrected
FROM fits JOIN dim_station USING (station_id)
LEFT JOIN (FROM pairs WHERE NOT trains) USING (station_id)
GROUP BY code, train_pairs, slope, intercept
"""


def next_day_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a station exceeds its warning level on the next day."""
    tables = Tables(spark, data_dir)
    return exceedance.next_day_exceedance(tables.facts(), tables.stations())


def station_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four groups by seasonal pattern, independent of absolute level."""
    tables = Tables(spark, data_dir)
    return regimes.station_regime_clusters(tables.facts(), tables.stations())
