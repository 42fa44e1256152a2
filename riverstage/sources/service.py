"""Spark data source for the observation service. Filter pushdown skips unneeded requests.

    service = ObservationService(plan_backfill(codes), http_transport(url))
    service.read().where("station_code = 'a' AND period_start >= '2026-01-01Z'").show()

Every action on the DataFrame resends the requests. To persist responses and resume after an
interruption, use ``riverstage.jobs.fetch``.
"""

import logging
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import dataset
from pyspark import cloudpickle
from pyspark.sql import DataFrame, datasource
from pyspark.sql.functions import col

from riverstage.ingest.requests import REQUEST_KEY
from riverstage.operators.ranking import with_row_number
from riverstage.scratch import new_scratch_path
from riverstage.session import session_settings
from riverstage.sources.commits import TIMESTAMP_PUSHDOWN_SETTINGS
from riverstage.sources.files import HadoopFiles
from riverstage.sources.schemas import RESPONSES_SCHEMA

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a request row as a dict and a timeout in seconds; returns the HTTP status and the body.
# It runs on the executors and may raise.
Transport = Callable[[dict, float], tuple[int | None, str | None]]

SERVICE_RESPONSE_SCHEMA = f"request_body STRING, {RESPONSES_SCHEMA}"
REQUEST_COLUMNS = ("request_body", "request_id", *REQUEST_KEY)

# Response bodies can be several megabytes, so tasks yield them in small batches.
RESPONSES_PER_BATCH = 16

FILTER_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

# Maps Spark's column-to-literal filters to the equivalent Arrow compute functions.
COMPARISON_FUNCTIONS = {
    datasource.EqualTo: "equal",
    datasource.GreaterThan: "greater",
    datasource.GreaterThanOrEqual: "greater_equal",
    datasource.LessThan: "less",
    datasource.LessThanOrEqual: "less_equal",
    datasource.StringStartsWith: "starts_with",
    datasource.StringEndsWith: "ends_with",
    datasource.StringContains: "match_substring",
}


@dataclass(frozen=True)
class Pacing:
    """Concurrency and throttling settings for requests to the service.

    Each of the ``connections`` pauses between requests. Responses are persisted after about
    ``requests_per_wave`` requests per connection, which bounds what an interrupted run must resend.
    """

    connections: int = 1
    pause_seconds: float = 0.8
    timeout_seconds: float = 30.0
    requests_per_wave: int = 1000


@dataclass(frozen=True)
class Connection:
    """Sends one task's requests sequentially."""

    transport: Transport
    pacing: Pacing

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``SERVICE_RESPONSE_SCHEMA`` batches. Transport errors give null status and body."""
        types = {"fetched_at": pa.timestamp("us", "UTC"), "http_status": pa.int32()}
        response_schema = pa.schema(types | {"body": pa.string()})
        for batch in batches:
            for offset in range(0, batch.num_rows, RESPONSES_PER_BATCH):
                requests = batch.slice(offset, RESPONSES_PER_BATCH)
                response_rows = [self._ask(request) for request in requests.to_pylist()]
                responses = pa.RecordBatch.from_pylist(response_rows, response_schema)
                sent = requests.select(REQUEST_COLUMNS)
                yield pa.record_batch(
                    sent.columns + responses.columns,
                    sent.column_names + responses.column_names,
                )

    def _ask(self, request: dict) -> dict:
        try:
            status, body = self.transport(request, self.pacing.timeout_seconds)
        except Exception as error:
            logging.warning("no answer to request %s: %r", request["request_id"], error)
            status, body = None, None
        response = {
            "fetched_at": datetime.now(UTC),
            "http_status": status,
            "body": body,
        }
        time.sleep(self.pacing.pause_seconds)
        return response


class ObservationService:
    """A table with one row per planned request, whose response is fetched lazily on read.

    The request plan is written once to shared scratch storage, one file per connection, and is
    never collected to the driver. Enables filter pushdown for Python data sources in the session.
    """

    def __init__(
        self, requests: DataFrame, transport: Transport, pacing: Pacing | None = None
    ):
        self.spark, pacing = requests.sparkSession, pacing or Pacing()
        plan_path = new_scratch_path(self.spark, "requests")
        numbered_df = with_row_number(requests, "request_id", REQUEST_KEY)
        plan_df = numbered_df.repartition(pacing.connections).sortWithinPartitions(
            "request_id"
        )
        with session_settings(self.spark, TIMESTAMP_PUSHDOWN_SETTINGS):
            plan_df.write.parquet(plan_path)
        files = HadoopFiles(self.spark).glob(f"{plan_path}/part-*")
        source_name = self._name = f"observation_service_{uuid.uuid4().hex}"

        class ObservationDataSource(datasource.DataSource):
            @classmethod
            def name(cls) -> str:
                return source_name

            def schema(self) -> str:
                return SERVICE_RESPONSE_SCHEMA

            def reader(self, schema) -> datasource.DataSourceReader:
                return _ResponseReader(files, Connection(transport, pacing))

        self.spark.conf.set(FILTER_PUSHDOWN_SETTING, "true")
        self.spark.dataSource.register(ObservationDataSource)

    def read(self) -> DataFrame:
        """Return the responses. Filters on request columns are applied before requests are sent.

        Spark keeps one set of pushed filters per read, so a query that scans the service twice,
        with different filters, must call this once for each scan.
        """
        responses_df = self.spark.read.format(self._name).load()
        # Always push a filter, or Spark would reuse those from the DataFrame's previous query.
        return responses_df.filter(col("request_id").isNotNull())


class _ResponseReader(datasource.DataSourceReader):
    def __init__(self, files: list[str], connection: Connection) -> None:
        self.files = files
        self.connection = connection
        self.wanted = pc.scalar(True)

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Push supported filters down to the plan. Return all filters for Spark to re-evaluate."""
        for predicate in map(_to_pushdown_predicate, filters):
            if predicate is not None:
                self.wanted &= predicate
        return filters

    def partitions(self) -> list[datasource.InputPartition]:
        return [datasource.InputPartition(file) for file in self.files]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        plan = dataset.dataset(
            partition.value.removeprefix("file:").replace("s3a://", "s3://", 1)
        )
        request_batches = plan.to_batches(
            filter=self.wanted, batch_size=RESPONSES_PER_BATCH
        )
        return self.connection.send(request_batches)


def _to_pushdown_predicate(spark_filter: datasource.Filter) -> pc.Expression | None:
    """Convert a filter to an Arrow predicate, or None if unsupported or on a response column."""
    if isinstance(spark_filter, datasource.Not):
        child_predicate = _to_pushdown_predicate(spark_filter.child)
        return None if child_predicate is None else ~child_predicate
    if spark_filter.attribute[0] not in REQUEST_COLUMNS:
        return None
    column = pc.field(spark_filter.attribute[0])
    if isinstance(spark_filter, datasource.IsNotNull):
        return column.is_valid()
    if isinstance(spark_filter, datasource.In) and None not in spark_filter.value:
        null_bool = pa.scalar(None, pa.bool_())
        return pc.if_else(column.is_valid(), column.isin(spark_filter.value), null_bool)
    if type(spark_filter) in COMPARISON_FUNCTIONS:
        return getattr(pc, COMPARISON_FUNCTIONS[type(spark_filter)])(
            column, spark_filter.value
        )
    return None
