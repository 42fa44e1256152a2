"""Deduplicate the live feed so that each reading is emitted exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riverstage.ingest.cleaning import with_measured_at
from riverstage.ingest.observations import is_accepted_datum
from riverstage.scratch import materialize
from riverstage.sources.partitions import CommittedTable
from riverstage.streaming.feed import is_on_time, filter_on_time_readings
from riverstage.streaming.memory import DedupStateStore
from riverstage.streaming.running import RunningStream, start


def stream_dedup(
    feed_df: DataFrame, folder: str, interval: str | None = None
) -> RunningStream:
    """Append the first occurrence of each on-time reading to ``readings`` in ``folder``.

    Rows that are not on time go to the ``untimely`` dead-letter table for a later batch load.
    """
    spark = feed_df.sparkSession
    dedup_store = DedupStateStore(spark, f"{folder}/readings")
    dead_letter_table = CommittedTable(
        spark, f"{folder}/untimely", feed_df.schema.toDDL()
    )
    is_valid = is_accepted_datum(col("hoedanigheid")) & col("proces_type").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        dead_letter_table.append_once(batch_df.filter(~is_on_time()), batch_id)
        dedup_store.remember(
            filter_on_time_readings(batch_df.filter(is_valid)), batch_id
        )

    query = start(
        with_measured_at(feed_df), process_batch, f"{folder}/checkpoint", interval
    )
    return RunningStream(query, dedup_store.read)
