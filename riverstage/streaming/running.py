"""Start streaming queries and wait for their results."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class RunningStream:
    """Handle to a started streaming job. ``result`` reads a snapshot of its current output."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Await termination and return the output. A job with no ``interval`` stops on its own."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.result()


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first, or a single Parquet file."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory unless the path is a glob.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def start(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch, resuming from ``checkpoint``.

    With an ``interval`` such as ``"10 minutes"`` the query keeps running; otherwise it processes
    the available data and stops. A restart can replay the last batch with the same batch id.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(write_batch).trigger(**trigger).start()
