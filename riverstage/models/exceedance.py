"""Predict the probability that a station exceeds its warning level the next day.

Levels change slowly, so the best predictors come from the previous day: the distance from the
warning level, and whether the level was rising. Examples are bucketed by these features (the
``situation`` column), and the model predicts the exceedance rate of the bucket's training examples.
"""

from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    lag,
    least,
    lit,
    log2,
    map_from_arrays,
    max_by,
    struct,
    when,
    zeroifnull,
)

from riverstage.domain import FIRST_TEST_DAY, WARNING_THRESHOLD
from riverstage.functions.times import utc_date
from riverstage.reports.rollups import select_series, drop_null_values
from riverstage.reports.thresholds import is_above
from riverstage.scratch import materialize

# The distance from the warning level is binned into bands that double in width, on either side.
MIN_BAND_WIDTH_CM = 5
BANDS_PER_SIDE = 7

# The fraction of yesterday's rise that is expected to continue today.
MOMENTUM = 0.5

# Prior weight, in pseudo-counts, for smoothing a bucket's estimate towards its parent bucket's.
PRIOR_CASES = 10


@dataclass(frozen=True)
class ExceedanceModel:
    """The exceedance probability for each feature bucket ``(above, band, rising)``."""

    chances: dict[tuple[bool, int, bool], float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "ExceedanceModel":
        """Collect the counts per bucket (only a few dozen rows) and smooth the exceedance rates."""
        counts = (
            examples.groupBy("situation")
            .agg(count("*"), count_if("exceeded"))
            .collect()
        )
        totals, positives = Counter(), Counter()
        for bucket, total, num_exceeded in counts:
            for prefix in _backoff_prefixes(tuple(bucket)):
                totals[prefix] += total
                positives[prefix] += num_exceeded

        def estimate_probability(bucket: tuple) -> float:
            estimate = 0.5
            for prefix in _backoff_prefixes(bucket):
                estimate = (positives[prefix] + PRIOR_CASES * estimate) / (
                    totals[prefix] + PRIOR_CASES
                )
            return estimate

        buckets = [
            (above, band, rising)
            for above in (False, True)
            for band in range(BANDS_PER_SIDE)
            for rising in (False, True)
        ]
        return cls({bucket: estimate_probability(bucket) for bucket in buckets})

    def probability(self) -> Column:
        """Look up the exceedance probability for each row's ``situation``."""
        buckets = [_feature_struct(*map(lit, bucket)) for bucket in self.chances]
        probabilities = map_from_arrays(
            array(*buckets), lit(list(self.chances.values()))
        )
        return probabilities[col("situation")]


def build_daily_examples(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Build one example per station and day for which the previous day was also observed.

    ``exceeded`` is that day's label; the features in ``situation`` use earlier days only.
    """
    daily_levels = (
        drop_null_values(select_series(facts))
        .groupBy("station_id", utc_date("measured_at").alias("full_date"))
        .agg(
            F.max("value_cm").alias("max_cm"),
            max_by("value_cm", "measured_at").cast("double").alias("closing_cm"),
        )
        .join(stations.dropna(subset=[WARNING_THRESHOLD]), "station_id")
    )
    window = Window.partitionBy("station_id").orderBy("full_date")

    def lag_closing_level(days_back: int) -> Column:
        is_consecutive = lag("full_date", days_back).over(window) == date_sub(
            "full_date", days_back
        )
        return when(is_consecutive, lag("closing_cm", days_back).over(window))

    rise = zeroifnull(col("yesterday") - col("day_before"))
    margin = col("yesterday") + MOMENTUM * rise - col(WARNING_THRESHOLD)
    band = least(log2(1 + F.abs(margin) / MIN_BAND_WIDTH_CM), lit(BANDS_PER_SIDE - 1))
    return (
        daily_levels.withColumns(
            {"yesterday": lag_closing_level(1), "day_before": lag_closing_level(2)}
        )
        .filter(col("yesterday").isNotNull())
        .select(
            "code",
            "full_date",
            is_above().alias("exceeded"),
            _feature_struct(margin > 0, band.cast("int"), rise > 0).alias("situation"),
        )
    )


def next_day_exceedance(
    facts: DataFrame, stations: DataFrame, test_from: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on the examples before ``test_from`` and predict a ``probability`` for the rest."""
    examples = materialize(build_daily_examples(facts, stations))
    is_test = col("full_date") >= lit(test_from)
    model = ExceedanceModel.fit(examples.filter(~is_test))
    return (
        examples.filter(is_test)
        .withColumn("probability", model.probability())
        .drop("situation")
    )


def _feature_struct(above: Column, band: Column, rising: Column) -> Column:
    return struct(above.alias("above"), band.alias("band"), rising.alias("rising"))


def _backoff_prefixes(bucket: tuple) -> list[tuple]:
    return [bucket[:length] for length in range(len(bucket) + 1)]
