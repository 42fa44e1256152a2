"""Compute live forecast errors as soon as the matching measurement is available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from riverstage.domain import FORECAST, MEASURED
from riverstage.functions.times import utc_date
from riverstage.sources.partitions import CommittedTable, partition_by_day
from riverstage.streaming.feed import INSTANT_KEY, filter_on_time_levels
from riverstage.streaming.memory import DedupStateStore
from riverstage.streaming.running import RunningStream, start

FORECAST_ERROR_SCHEMA = """
    station_code STRING, measured_at TIMESTAMP, forecast_cm DOUBLE, reading_cm DOUBLE,
    error_cm DOUBLE
"""


def stream_forecast_errors(
    feed_df: DataFrame, folder: str, interval: str | None = None
) -> RunningStream:
    """Append the forecast error to ``errors`` once both a forecast and its measurement arrive.

    No streaming state is held between batches. Unmatched values stay in storage and are read
    again only when a later poll, however late, contains a reading for the same day.
    """
    dedup_store = DedupStateStore(feed_df.sparkSession, f"{folder}/seen")
    partitioning = partition_by_day(utc_date("measured_at"))
    error_table = CommittedTable(
        feed_df.sparkSession,
        f"{folder}/errors",
        FORECAST_ERROR_SCHEMA,
        partitioning,
        INSTANT_KEY,
    )

    def pivot_value(process_type: str) -> Column:
        return F.max(when(col("proces_type") == process_type, col("value_cm")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = dedup_store.remember(batch_df, batch_id)
        errors_df = (
            dedup_store.on_days_of(new_df)
            .join(new_df, list(INSTANT_KEY), "left_semi")
            .groupBy(*INSTANT_KEY)
            .agg(
                pivot_value(FORECAST).alias("forecast_cm"),
                pivot_value(MEASURED).alias("reading_cm"),
            )
            .withColumn("error_cm", col("forecast_cm") - col("reading_cm"))
        )
        error_table.append_once(errors_df.filter(col("error_cm").isNotNull()), batch_id)

    levels_df = filter_on_time_levels(
        feed_df.filter(col("proces_type").isin(FORECAST, MEASURED))
    )
    return RunningStream(
        start(levels_df, process_batch, f"{folder}/checkpoint", interval),
        error_table.read,
    )
