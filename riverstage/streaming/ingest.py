"""Load responses into the warehouse as they land."""

from pyspark.sql import DataFrame

from riverstage.jobs.load import load_responses
from riverstage.sources.warehouse import Warehouse
from riverstage.streaming.running import RunningStream, start


def stream_ingest(
    responses_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> RunningStream:
    """Run the batch loader on every micro-batch. The result is all facts loaded so far.

    Readings are deduplicated against the fact table itself, so no watermark is needed, late data
    is never dropped, and replaying a batch after a restart is idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_responses(batch_df, warehouse)

    def read_loaded_facts() -> DataFrame:
        return warehouse.fact_table.read(initial=False)

    query = start(
        responses_df,
        process_batch,
        f"{warehouse.location}/checkpoints/ingest",
        interval,
    )
    return RunningStream(query, read_loaded_facts)
