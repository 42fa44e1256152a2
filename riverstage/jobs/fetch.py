"""Split requests to fit the service limit, send them from executors and land the responses."""

import logging
import urllib.error
import urllib.request
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riverstage.domain import BACKFILL_PERIOD, DISCHARGE, LEVEL, MAX_POINTS, Period
from riverstage.ingest.observations import decode_responses, get_latest_attempts
from riverstage.ingest.requests import (
    REQUEST_KEY,
    get_peak_hourly_points,
    plan_backfill,
    split_requests,
)
from riverstage.ingest.stations import get_registry_codes
from riverstage.jobs.findings import report_findings
from riverstage.operators.merge import exclude_existing_keys
from riverstage.operators.ranking import with_row_number
from riverstage.scratch import materialize_as_parquet
from riverstage.sources import schemas
from riverstage.sources.commits import publish_table
from riverstage.sources.files import HadoopFiles
from riverstage.sources.service import (
    SERVICE_RESPONSE_SCHEMA,
    Connection,
    Pacing,
    Transport,
)
from riverstage.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def size_requests(
    registry: DataFrame,
    warehouse: Warehouse,
    output: str,
    period: Period = BACKFILL_PERIOD,
    max_points: int = MAX_POINTS,
    quantities: Sequence[str] = (LEVEL, DISCHARGE),
) -> DataFrame:
    """Plan a backfill with at most ``max_points`` per response and publish it as ``requests``.

    Returns the plan, which can be passed to ``fetch_responses``. The ``oversized_requests`` report
    lists the series that exceed the limit within a single hour.
    """
    facts = warehouse.facts().filter(col("grootheid").isin(*quantities))
    yearly_requests = plan_backfill(get_registry_codes(registry), quantities, period)
    sized_requests = split_requests(
        yearly_requests, get_peak_hourly_points(facts, warehouse.stations()), max_points
    )
    plan = publish_table(sized_requests, f"{output}/requests")
    report_columns = ["station_code", "grootheid", "hourly_points"]
    oversized = (
        plan.filter(col("hourly_points") > max_points)
        .select(*report_columns)
        .distinct()
    )
    description = f"series have more than {max_points} points in a single hour"
    report_findings(
        oversized, description, f"{output}/reports/oversized_requests", report_columns
    )
    return plan


def http_transport(url: str) -> Transport:
    """Return a transport that POSTs each request body to ``url``."""

    def post(request: dict, timeout: float) -> tuple[int, str]:
        http_request = urllib.request.Request(
            url, request["request_body"].encode(), {"Content-Type": "application/json"}
        )
        try:
            response = urllib.request.urlopen(http_request, timeout=timeout)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode(errors="replace")

    return post


def read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the landed responses, or return an empty DataFrame if the directory does not exist."""
    if not HadoopFiles(spark).exists(landing_dir):
        return schemas.empty_table(spark, schemas.RESPONSES_SCHEMA)
    return schemas.read_parquet(spark, landing_dir, schemas.RESPONSES_SCHEMA)


def fetch_responses(
    requests: DataFrame,
    transport: Transport,
    landing_dir: str,
    rate_limit: Pacing | None = None,
    *,
    resend_failed: bool = False,
) -> DataFrame:
    """Send the requests with no landed response, and return the latest response to every request.

    Failures are landed like any other response: they do not abort the job and are skipped on
    reruns. Use ``resend_failed``, e.g. after an outage, to land a new attempt alongside the old
    one. Requests are read-only, so Spark can safely retry a task after losing an executor.
    """
    spark = requests.sparkSession
    rate_limit = rate_limit or Pacing()
    landed = read_landed_responses(spark, landing_dir)
    max_request_id = landed.agg(F.max("request_id")).first()[0] or 0
    if resend_failed:
        landed = decode_responses(landed, read_points=False).filter(
            col("failure").isNull()
        )
    numbered = with_row_number(
        exclude_existing_keys(requests, landed, REQUEST_KEY), "place", REQUEST_KEY
    )
    pending = materialize_as_parquet(
        numbered.withColumn("request_id", max_request_id + col("place"))
    )
    total = pending.count()
    batch_size = rate_limit.connections * rate_limit.requests_per_wave
    for batch_start in range(0, total, batch_size):
        batch_end = min(batch_start + batch_size, total)
        responses = (
            pending.filter(col("place").between(batch_start + 1, batch_end))
            .drop("place")
            .repartition(rate_limit.connections, "request_id")
            .mapInArrow(Connection(transport, rate_limit).send, SERVICE_RESPONSE_SCHEMA)
        )
        # Appending to a shared directory would also commit task files left by a killed run.
        responses.write.parquet(f"{landing_dir}/wave={uuid.uuid4()}")
        logger.info("landed %d of %d answers", batch_end, total)
    latest_responses = get_latest_attempts(
        read_landed_responses(spark, landing_dir), REQUEST_KEY
    )
    return latest_responses.join(requests, list(REQUEST_KEY), "left_semi")
