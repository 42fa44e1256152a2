"""Command-line interface with one subcommand per job, plus ``query`` for predefined queries."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from riverstage import domain
from riverstage.functions.columns import explode_literals
from riverstage.ingest.observations import decode_responses, flatten_observations
from riverstage.ingest.requests import plan_backfill, plan_recent_requests
from riverstage.ingest.stations import get_registry_codes
from riverstage.jobs import (
    backfill,
    compact,
    daily_summary,
    dimensions,
    discover,
    export,
    fetch,
    load,
    migrate,
    publish,
    rebuild,
    refresh,
    retire,
    verify,
)
from riverstage.jobs import publish_archive as publishing
from riverstage.jobs.findings import CheckFailed
from riverstage.plans.listing import all_queries
from riverstage.reports import responses as response_reports
from riverstage.reports.catalogue import ACTIVE_YEARS
from riverstage.reports.waves import CREST_WINDOW_HOURS, MAX_TRAVEL_HOURS
from riverstage.scratch import materialize_as_parquet
from riverstage.session import build_session
from riverstage.sources import schemas
from riverstage.sources.catalogues import read_location_pages, read_series_catalogue
from riverstage.sources.commits import read_published
from riverstage.sources.csv_files import read_snapshots
from riverstage.sources.registries import read_station_registry, read_threshold_registry
from riverstage.sources.service import ObservationService, Pacing
from riverstage.sources.warehouse import Warehouse
from riverstage.streaming import boards, crossings, dedup, forecasts, ingest, spells
from riverstage.streaming.feed import build_feed_from_responses
from riverstage.streaming.running import read_stream

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame]

STREAMS = {
    "dedup": dedup.stream_dedup,
    "forecast-errors": forecasts.stream_forecast_errors,
    "reporting-spells": spells.stream_reporting_spells,
}
STREAMS_WITH_STATIONS = {
    "daily-exceedance": boards.stream_daily_exceedance,
    "latest-levels": boards.stream_latest_levels,
    "threshold-crossings": crossings.stream_threshold_crossings,
}


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp argument, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def period(text: str) -> domain.Period:
    """Parse a date range argument given as two ISO 8601 dates separated by a slash."""
    first_day, last_day = text.split("/")
    return domain.Period(date.fromisoformat(first_day), date.fromisoformat(last_day))


OPTIONS = {
    "active-years": {
        "nargs": "+",
        "type": int,
        "default": ACTIVE_YEARS,
        "help": "recent years",
    },
    "alarms": {"help": "Parquet table of the official alarm heights"},
    "archive": {"help": "folder of archive CSV files"},
    "as-of": {
        "type": moment,
        "help": "the moment that counts as now; repeat it to resume a poll",
    },
    "catalogue": {"help": "series catalogue: CSV export or .parquet"},
    "codes": {"nargs": "+", "help": "only these station codes"},
    "connections": {
        "type": int,
        "default": Pacing.connections,
        "help": "parallel senders",
    },
    "crest-hours": {
        "type": int,
        "default": CREST_WINDOW_HOURS,
        "help": "a crest is highest this long",
    },
    "data": {"help": "data folder to read"},
    "interval": {"help": "keep running, with a batch this often, such as '10 minutes'"},
    "job": {"choices": [*STREAMS, *STREAMS_WITH_STATIONS]},
    "kind": {"choices": [domain.BACKFILL, domain.POLL, domain.PROBE]},
    "legacy": {"help": "Parquet fact table to migrate"},
    "links": {"help": "Parquet table of neighbouring stations"},
    "locations": {"help": "location catalogue: JSON file, folder of them or .parquet"},
    "max-gap": {"type": int, "default": 60, "help": "longest gap to fill, in minutes"},
    "max-points": {
        "type": int,
        "default": domain.MAX_POINTS,
        "help": "points in one answer",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "see list-queries",
    },
    "output": {"help": "folder to write into"},
    "pause": {
        "type": float,
        "default": Pacing.pause_seconds,
        "help": "seconds per request",
    },
    "period": {
        "type": period,
        "metavar": "FIRST/LAST",
        "help": "such as 2023-01-01/2026-03-31",
    },
    "quantities": {"nargs": "+", "help": "quantity codes, such as WATHTE Q"},
    "registry": {
        "help": "station registry: YAML or JSON file, folder of them or .parquet"
    },
    "requests": {"help": "the folder of requests that size-requests wrote"},
    "resend-failed": {
        "action": "store_true",
        "help": "also send requests that failed earlier",
    },
    "responses": {"help": "landing folder of responses"},
    "retired": {"help": "folder for retired stations and their facts"},
    "snapshots": {"help": "folder of CSV snapshots, or .parquet of polled readings"},
    "terms": {"nargs": "+", "help": "place names to look for, in lower case"},
    "thresholds": {
        "help": "threshold registry: YAML or JSON file, folder of them or .parquet"
    },
    "timeout": {
        "type": float,
        "default": Pacing.timeout_seconds,
        "help": "seconds to wait",
    },
    "travel-hours": {
        "type": int,
        "default": MAX_TRAVEL_HOURS,
        "help": "longest time along a link",
    },
    "url": {"help": "address of the observation service"},
    "warehouse": {"help": "warehouse folder"},
    "where": {
        "help": "SQL condition on station_code, grootheid, period_start and period_end"
    },
}
PACING_OPTIONS = ("connections", "pause", "timeout")

COMMANDS: list[tuple[Command, Sequence[str], Sequence[str]]] = []


def register_command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given ``OPTIONS`` keys."""

    def decorator(func: Command) -> Command:
        COMMANDS.append((func, required, optional))
        return func

    return decorator


@register_command("name", "data")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a data directory without modifying it."""
    return all_queries()[args.name](spark, args.data)


@register_command("catalogue", "terms", optional=["quantities", "active-years"])
def find_stations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search the series catalogue for place names."""
    catalogue = read_series_catalogue(spark, args.catalogue)
    terms = _create_single_column_df(spark, "term", args.terms)
    quantities = args.quantities or domain.QUANTITIES
    matches = discover.find_stations(catalogue, terms, quantities, args.active_years)
    return matches.orderBy("grootheid", "term", "match_rank")


@register_command(
    "catalogue",
    "locations",
    "registry",
    "warehouse",
    "output",
    optional=["active-years"],
)
def propose_stations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Propose catalogue sites as new stations, each with its distance from the network."""
    return discover.propose_stations(
        read_series_catalogue(spark, args.catalogue),
        read_location_pages(spark, args.locations),
        read_station_registry(spark, args.registry),
        Warehouse(spark, args.warehouse),
        args.output,
        args.active_years,
    )


@register_command("registry")
def validate_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the required fields missing from registry entries."""
    return dimensions.validate_registry(read_station_registry(spark, args.registry))


@register_command(
    "kind",
    "registry",
    "url",
    "responses",
    optional=[
        "codes",
        "quantities",
        "period",
        "as-of",
        "resend-failed",
        *PACING_OPTIONS,
    ],
)
def fetch_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Send backfill, poll or probe requests and write the responses to the landing directory."""
    stations = _get_selected_codes(spark, args)
    if stations is None:
        stations = get_registry_codes(read_station_registry(spark, args.registry))
    default_quantities = (
        domain.PROBED_QUANTITIES if args.kind == domain.PROBE else [domain.LEVEL]
    )
    quantities = args.quantities or default_quantities
    if args.kind == domain.BACKFILL:
        requests = plan_backfill(
            stations, quantities, args.period or domain.BACKFILL_PERIOD
        )
    else:
        requests = plan_recent_requests(
            stations, _resolve_as_of(args), quantities, run_kind=args.kind
        )
    return _send_requests(requests, args)


@register_command("registry", "warehouse", "output", optional=["period", "max-points"])
def size_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Plan backfill requests that fit the service's response limit at observed reporting rates."""
    registry = read_station_registry(spark, args.registry)
    backfill_period = args.period or domain.BACKFILL_PERIOD
    warehouse = Warehouse(spark, args.warehouse)
    return fetch.size_requests(
        registry, warehouse, args.output, backfill_period, args.max_points
    )


@register_command(
    "requests", "url", "responses", optional=["resend-failed", *PACING_OPTIONS]
)
def send_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Send the requests planned by size-requests and write the responses to the landing directory."""
    return _send_requests(read_published(spark, args.requests), args)


@register_command("registry", "url", "where", optional=["period", *PACING_OPTIONS])
def query_service(spark: SparkSession, args: Namespace) -> DataFrame:
    """Send only the backfill requests that match a filter and show the returned readings."""
    codes = get_registry_codes(read_station_registry(spark, args.registry))
    requests = plan_backfill(
        codes, domain.QUANTITIES, args.period or domain.BACKFILL_PERIOD
    )
    service = ObservationService(
        requests, fetch.http_transport(args.url), _build_pacing(args)
    )
    responses = materialize_as_parquet(service.read().filter(args.where))
    return flatten_observations(decode_responses(responses))


@register_command("responses", optional=["codes"])
def inspect_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the series in landed responses to help diagnose unexpected row counts."""
    responses = _read_responses(spark, args)
    if args.codes:
        responses = responses.filter(responses["station_code"].isin(*args.codes))
    return response_reports.inspect_responses(responses).orderBy(
        "request_id", "series_no"
    )


@register_command("responses", "registry", "output", optional=["quantities"])
def discover_quantities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Determine which quantities each station publishes from landed probe responses."""
    registry = read_station_registry(spark, args.registry)
    quantities = args.quantities or domain.PROBED_QUANTITIES
    return discover.discover_quantities(
        _read_responses(spark, args), registry, args.output, quantities
    )


@register_command("responses", "registry", "output", optional=["period"])
def backfill_levels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the level archives and the coverage report."""
    registry = read_station_registry(spark, args.registry)
    return backfill.backfill_levels(
        _read_responses(spark, args), registry, args.output, args.period
    )


@register_command("responses", "registry", "output", optional=["codes", "period"])
def backfill_discharge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the discharge archives."""
    registry = read_station_registry(spark, args.registry)
    return backfill.backfill_discharge(
        _read_responses(spark, args),
        registry,
        args.output,
        _get_selected_codes(spark, args),
        args.period,
    )


@register_command("responses", "registry", "output", optional=["as-of"])
def weekly_snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a snapshot of the latest poll on the as-of date."""
    registry = read_station_registry(spark, args.registry)
    return backfill.weekly_snapshot(
        _read_responses(spark, args), registry, args.output, _resolve_as_of(args)
    )


@register_command("output")
def publish_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the current archives and snapshots as plain CSV files with a manifest."""
    return publishing.publish_archive(spark, args.output)


@register_command("snapshots", "output")
def publish_sample(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the first rows of each snapshot as a CSV sample."""
    return publish.publish_snapshot_sample(
        read_snapshots(spark, args.snapshots), args.output
    )


@register_command("registry", "warehouse")
def seed_stations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert new stations from the registry into the station dimension."""
    registry = read_station_registry(spark, args.registry)
    return dimensions.seed_stations(registry, Warehouse(spark, args.warehouse))


@register_command("registry", "warehouse", "retired")
def retire_stations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move stations no longer in the registry, along with their facts, to a separate warehouse."""
    registry = read_station_registry(spark, args.registry)
    warehouses = Warehouse(spark, args.warehouse), Warehouse(spark, args.retired)
    return retire.retire_stations(registry, *warehouses)


@register_command("warehouse", optional=["period"])
def seed_dates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert missing dates into the date dimension."""
    warehouse = Warehouse(spark, args.warehouse)
    return dimensions.seed_dates(warehouse, args.period or domain.CALENDAR_PERIOD)


@register_command("thresholds", "warehouse")
def load_thresholds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the threshold registry into the station dimension."""
    thresholds = read_threshold_registry(spark, args.thresholds)
    return dimensions.load_thresholds(thresholds, Warehouse(spark, args.warehouse))


@register_command("locations", "registry", "warehouse")
def add_coordinates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load coordinates from the location catalogue into the station dimension."""
    pages = read_location_pages(spark, args.locations)
    registry = read_station_registry(spark, args.registry)
    return dimensions.add_coordinates(pages, registry, Warehouse(spark, args.warehouse))


@register_command("archive", "warehouse")
def load_measurements(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load archive CSV files and report the stored row counts after the load."""
    return load.load_measurements(
        args.archive, Warehouse(spark, args.warehouse)
    ).stored_counts()


@register_command("snapshots", "warehouse")
def load_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load polled readings and report the stored row counts after the load."""
    snapshots = read_snapshots(spark, args.snapshots)
    return load.load_snapshots(
        snapshots, Warehouse(spark, args.warehouse)
    ).stored_counts()


@register_command("legacy", "warehouse")
def migrate_fact_key(spark: SparkSession, args: Namespace) -> DataFrame:
    """Migrate a legacy fact table that predates the quantity column into the warehouse."""
    legacy_df = spark.read.parquet(args.legacy)
    migrated_df = migrate.migrate_fact_key(legacy_df, Warehouse(spark, args.warehouse))
    return migrated_df.groupBy("grootheid").count()


@register_command(
    "responses", "registry", "thresholds", "warehouse", "output", optional=["locations"]
)
def rebuild_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the warehouse end to end from the registries and landed responses."""
    return rebuild.rebuild_warehouse(
        _read_responses(spark, args),
        read_station_registry(spark, args.registry),
        read_threshold_registry(spark, args.thresholds),
        Warehouse(spark, args.warehouse),
        args.output,
        location_pages=(
            read_location_pages(spark, args.locations) if args.locations else None
        ),
        with_discharge=True,
    )


@register_command("warehouse")
def compact_facts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact and sort each monthly partition fragmented by incremental loads."""
    return (
        compact.compact_facts(Warehouse(spark, args.warehouse))
        .groupBy("grootheid")
        .count()
    )


@register_command("warehouse", "output")
def verify_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the warehouse's keys, referential integrity and load rules, and list every violation."""
    return verify.verify_warehouse(Warehouse(spark, args.warehouse), args.output)


@register_command("archive", "warehouse", "output")
def reconcile_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which facts a restore from the archive would change, add or remove."""
    return verify.reconcile_archive(
        args.archive, Warehouse(spark, args.warehouse), args.output
    )


@register_command("warehouse", "output", optional=["max-gap"])
def clean_level_series(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish valid water levels resampled to ten-minute intervals, with short gaps filled."""
    warehouse = Warehouse(spark, args.warehouse)
    return publish.publish_clean_levels(warehouse, args.output, 60 * args.max_gap)


@register_command("warehouse")
def refresh_daily_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge facts loaded since the last refresh into the daily level summary."""
    return daily_summary.refresh_daily_summary(Warehouse(spark, args.warehouse))


@register_command("warehouse", "output", optional=["as-of"])
def build_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the dashboard's data as dashboard.json."""
    warehouse = Warehouse(spark, args.warehouse)
    entries = publish.build_dashboard(
        warehouse, _resolve_as_of(args).date(), args.output
    )
    return entries.groupBy("section").count()


@register_command("snapshots", "warehouse", "output", optional=["as-of"])
def refresh_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load snapshots, bring dashboard.json up to date, and list the figures that changed."""
    snapshots = read_snapshots(spark, args.snapshots)
    warehouse = Warehouse(spark, args.warehouse)
    return refresh.refresh_dashboard(
        snapshots, warehouse, _resolve_as_of(args).date(), args.output
    )


@register_command("alarms", "links", "warehouse", "output")
def derive_alarm_heights(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish official alarm heights, with illustrative values for stations that have none."""
    alarms = schemas.read_parquet(spark, args.alarms, schemas.ALARM_LEVELS_SCHEMA)
    warehouse = Warehouse(spark, args.warehouse)
    return publish.publish_alarm_heights(
        alarms, _read_station_links(spark, args), warehouse, args.output
    )


@register_command(
    "links", "warehouse", "output", optional=["crest-hours", "travel-hours"]
)
def flood_waves(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish every flood crest with the wave that it belongs to."""
    warehouse = Warehouse(spark, args.warehouse)
    window_hours = (args.crest_hours, args.travel_hours)
    return publish.publish_flood_waves(
        warehouse, _read_station_links(spark, args), args.output, *window_hours
    )


@register_command("warehouse", "output")
def export_star_schema(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the star schema as CSV files and DDL for bulk loading into a SQL database."""
    records = export.export_star_schema(Warehouse(spark, args.warehouse), args.output)
    return records.groupBy("table_name").count()


@register_command("warehouse", "output")
def export_wide_facts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the facts joined to both dimensions as a denormalized table for reporting tools."""
    return publish.export_wide_facts(Warehouse(spark, args.warehouse), args.output)


@register_command("responses", "warehouse", optional=["interval"])
def stream_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream responses from the landing directory into the warehouse."""
    responses = read_stream(spark, args.responses, schemas.RESPONSES_SCHEMA)
    return ingest.stream_ingest(
        responses, Warehouse(spark, args.warehouse), args.interval
    ).finish()


@register_command("job", "responses", "warehouse", "output", optional=["interval"])
def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on incoming poll responses."""
    feed = build_feed_from_responses(
        read_stream(spark, args.responses, schemas.RESPONSES_SCHEMA)
    )
    output_dir = f"{args.output}/{args.job}"
    if args.job in STREAMS:
        return STREAMS[args.job](feed, output_dir, args.interval).finish()
    stations = Warehouse(spark, args.warehouse).stations()
    return STREAMS_WITH_STATIONS[args.job](
        feed, stations, output_dir, args.interval
    ).finish()


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all ``COMMANDS``. The selected handler is stored in ``args.run``."""
    parser = argparse.ArgumentParser(prog="riverstage", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, required, optional in COMMANDS:
        name = func.__name__.replace("_", "-")
        help_text = func.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
        subparser.add_argument(
            "--order-by", nargs="+", help="columns to sort the result by"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
        subparser.set_defaults(run=func)
    list_parser = subparsers.add_parser(
        "list-queries", help="Say what each ready-made query gives."
    )
    list_parser.set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        print(
            "".join(
                f"{name}: {func.__doc__}\n" for name, func in all_queries().items()
            ),
            end="",
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riverstage").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except CheckFailed as error:
        logger.error("%s", error)
        return 1
    if args.order_by:
        result = result.orderBy(*args.order_by)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


def _resolve_as_of(args: Namespace) -> datetime:
    return args.as_of or datetime.now(UTC)


def _build_pacing(args: Namespace) -> Pacing:
    return Pacing(args.connections, args.pause, args.timeout)


def _send_requests(requests: DataFrame, args: Namespace) -> DataFrame:
    transport = fetch.http_transport(args.url)
    responses = fetch.fetch_responses(
        requests,
        transport,
        args.responses,
        _build_pacing(args),
        resend_failed=args.resend_failed,
    )
    return (
        response_reports.classify_fetch_outcomes(responses).groupBy("outcome").count()
    )


def _read_station_links(spark: SparkSession, args: Namespace) -> DataFrame:
    return schemas.read_parquet(spark, args.links, schemas.STATION_LINKS_SCHEMA)


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return schemas.read_parquet(spark, args.responses, schemas.RESPONSES_SCHEMA)


def _get_selected_codes(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return _create_single_column_df(spark, "code", args.codes) if args.codes else None


def _create_single_column_df(
    spark: SparkSession, column_name: str, values: Sequence[str]
) -> DataFrame:
    return spark.range(1).select(
        explode_literals(sorted(set(values))).alias(column_name)
    )
