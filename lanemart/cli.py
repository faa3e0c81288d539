"""Order analytics jobs. Each job exits with status 1 if its input fails validation."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lanemart import tables
from lanemart.errors import ConfigurationError, LanemartError
from lanemart.feeds import ALL_FEEDS, CATALOG, ORDER_FEEDS, Feed
from lanemart.operators.geography import build_postal_lookup
from lanemart.operators.joins import Lookup
from lanemart.plans import (
    facts,
    incremental,
    postal,
    quality,
    refresh,
    serving,
    staging,
)
from lanemart.plans.compaction import TARGET_BYTES, compact_days
from lanemart.plans.deployment import Deployment, run_deployment
from lanemart.plans.manifest import Run
from lanemart.queries.catalog import discover_queries, parse_arguments, stores_tables
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.session import build_session
from lanemart.sources.database import Database
from lanemart.sources.postal_sheet import read_postal_sheet
from lanemart.sources.source import Source
from lanemart.sources.warehouse import Warehouse
from lanemart.streaming import counters, orders
from lanemart.streaming import facts as fact_streams
from lanemart.streaming.runner import Landing

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Call:
    """The Spark session and parsed options for a CLI invocation."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def source(self) -> Source:
        """The raw feeds at ``--source``."""
        return Source(self.spark, self.options.source)

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse at ``--target``."""
        return Warehouse(self.spark, self.options.target)

    @property
    def rules(self) -> Rules:
        """The business rules from ``--rules``, or the defaults."""
        path = self.options.rules
        return (
            Rules.from_json(path.read_text(encoding="utf-8")) if path else DEFAULT_RULES
        )

    @property
    def run(self) -> Run:
        """The run metadata to record in the manifest."""
        return Run(
            self.options.run_at or datetime.now(),
            self.options.release,
            self.options.note,
        )

    def postal(self) -> Lookup:
        """Build a lookup from the stored postal table, including all merged corrections."""
        return build_postal_lookup(self.warehouse.read(tables.POSTAL))

    def sheet(self) -> DataFrame:
        """Read the postal sheet or corrections sheet at ``--sheet``."""
        return read_postal_sheet(self.spark, self.options.sheet)

    def feeds(self, default: Sequence[Feed]) -> Sequence[Feed]:
        """Return the feeds selected on the command line, or ``default`` if none were."""
        return [feed for feed in ALL_FEEDS if feed.name in self.options.feed] or default

    def database(self) -> Database:
        """Return the database configured by the JDBC options."""
        path = self.options.jdbc_properties
        properties = json.loads(path.read_text(encoding="utf-8")) if path else {}
        return Database(
            self.spark, self.options.jdbc_url, self.options.jdbc_schema, properties
        )


def full_refresh(call: Call) -> None:
    """Validate the feeds, then rebuild every table in a profile."""
    profile = call.options.profile
    strict = call.options.strict
    refresh.full_refresh(
        call.source, call.warehouse, profile, call.run, call.rules, strict
    )


def catch_up(call: Call) -> None:
    """Incrementally refresh every table in a profile, rebuilding only days with new rows."""
    profile = call.options.profile
    since = call.options.since
    refresh.incremental_refresh(
        call.source, call.warehouse, profile, call.run, since, call.rules
    )


def deploy(call: Call) -> None:
    """Publish a deployment's tables to the table catalog, as configured in its settings file."""
    settings = Deployment.from_json(call.options.settings.read_text(encoding="utf-8"))
    if call.options.rules:
        settings = replace(settings, rules=call.rules)
    run_deployment(call.spark, settings, call.run)


def compact(call: Call) -> None:
    """Compact small files in date-partitioned tables."""
    for name in call.options.table:
        compact_days(
            call.warehouse,
            tables.get_date_partitioned_tables()[name],
            call.options.file_mb << 20,
        )


def rebuild_marts(call: Call) -> None:
    """Rebuild a profile's marts from the stored fact tables."""
    refresh.rebuild_marts(call.warehouse, call.options.profile, call.run)


def load_facts(call: Call) -> None:
    """Overwrite the fact tables directly from the raw feeds."""
    feeds = call.feeds(ALL_FEEDS)
    strict = call.options.strict
    facts.load_facts(
        call.source, call.postal(), call.warehouse, feeds, call.rules, strict
    )


def extract(call: Call) -> None:
    """Extract the feeds to staging by day, optionally reading the catalog feed over JDBC."""
    source = call.source
    first_day = call.options.first_day
    last_day = call.options.last_day
    if call.options.jdbc_url:
        date_range = first_day or call.rules.catalog_start_day, last_day or date.today()
        listings_df = call.database().read(
            CATALOG.source_table, CATALOG.time_column, *date_range
        )
        source = replace(source, elsewhere={CATALOG: listings_df})
    feeds = call.feeds(ALL_FEEDS)
    staging.extract_to_staging(
        source, call.warehouse, feeds, first_day, last_day, call.rules
    )


def transform(call: Call) -> None:
    """Transform staged files into fact tables."""
    staging.transform_staged(call.warehouse, call.postal(), call.feeds(ALL_FEEDS))


def resume(call: Call) -> None:
    """Build the daily fact partitions not completed by a previous run of this command."""
    feeds = call.feeds(ORDER_FEEDS)
    incremental.resume_facts(
        call.source, call.postal(), call.warehouse, feeds, rules=call.rules
    )


def refresh_days(call: Call) -> None:
    """Overwrite the given date partitions; defaults to missing ones and those with new rows."""
    refresh_args = call.postal(), call.warehouse, call.feeds(ORDER_FEEDS)
    since = call.options.landed_since
    days = call.options.day
    incremental.refresh_feeds(call.source, *refresh_args, since, days, call.rules)


def load_postal(call: Call) -> None:
    """Overwrite the postal table from a sheet."""
    postal.load_postal(call.sheet(), call.warehouse)


def merge_postal(call: Call) -> None:
    """Upsert a corrections sheet into the postal table."""
    postal.merge_postal(call.sheet(), call.warehouse)


def backfill_geo(call: Call) -> None:
    """Backfill the fact tables' geography columns from a corrections sheet."""
    first_day = call.options.first_day or date.min
    last_day = call.options.last_day or date.max
    postal.backfill_geography(call.sheet(), call.warehouse, first_day, last_day)


def check_freshness(call: Call) -> None:
    """Fail if any order feed has no recent rows."""
    quality.check_freshness(call.source, call.options.run_date or date.today())


def quality_report(call: Call) -> None:
    """Append the days before the run date to the data quality report."""
    run_date = call.options.run_date or date.today()
    quality.append_quality_report(
        call.source, call.warehouse, run_date, call.options.days or None
    )


def load_database(call: Call) -> None:
    """Load the fact tables and seller roster, or all tables in a profile, into a database."""
    profile = call.options.all_of
    selected_tables = (
        profile.published
        if profile
        else map(tables.FACT_BY_FEED.get, call.feeds(ALL_FEEDS))
    )
    serving.load_database(
        call.database(),
        {table: call.warehouse.read(table) for table in selected_tables},
    )


def export_summary(call: Call) -> None:
    """Export the summary page's data file from the stored monthly mart."""
    serving.export_summary(call.warehouse.read(tables.DISTRICT_MONTHLY), call.warehouse)


_STREAMS = {
    "refresh": fact_streams.start_refresh,
    "logistics-fact": fact_streams.start_logistics_fact,
    "quality-report": counters.start_quality_report,
    "monthly-sellers": counters.start_monthly_sellers,
    "hourly-orders": counters.start_hourly_orders,
    "order-status": orders.start_order_status,
    "order-shipments": orders.start_order_shipments,
}


def stream(call: Call) -> None:
    """Ingest files from the landing zone, once or on a trigger interval."""
    start_stream = _STREAMS[call.options.stream]
    params = inspect.signature(start_stream).parameters
    if "postal" in params:
        start_stream = partial(start_stream, postal=call.postal())
    if "rules" in params:
        start_stream = partial(start_stream, rules=call.rules)
    landing = Landing(call.spark, call.options.landing, call.options.interval)
    start_stream(landing, call.warehouse).awaitTermination()


def query(call: Call) -> None:
    """Run a query on the raw feeds, and write the result or show its first rows."""
    query_fn = discover_queries()[call.options.query]
    target = call.options.tables
    if target and not stores_tables(query_fn):
        raise ConfigurationError(f"{call.options.query} stores no tables; use --output")
    kwargs = parse_arguments(query_fn, call.options.arguments)
    if target:
        kwargs["target"] = target
    if "rules" in inspect.signature(query_fn).parameters:
        kwargs["rules"] = call.rules
    result_df = query_fn(call.spark, call.options.source, **kwargs)
    if call.options.output:
        result_df.write.parquet(call.options.output)
    else:
        result_df.show(truncate=False)


def _release(text: str) -> tuple[int, int, int]:
    major, minor, patch = map(int, text.split("."))
    return major, minor, patch


_DATE_ARG = {"type": date.fromisoformat, "metavar": "DAY"}
_TIMESTAMP_ARG = {"type": datetime.fromisoformat, "metavar": "TIME"}
_FEEDS_ARG = {"dest": "feed", "nargs": "+", "default": ()}
_PROFILE_ARG = {"type": refresh.Profile, "choices": list(refresh.Profile)}
_OPTIONS = {
    "--source": {"required": True, "help": "folder of the raw feeds"},
    "--target": {"required": True, "help": "folder of the stored tables"},
    "--landing": {"required": True, "help": "folder in which files arrive"},
    "--sheet": {
        "required": True,
        "help": "a Parquet table, or a .csv file with a header",
    },
    "--feed": _FEEDS_ARG | {"choices": [feed.name for feed in ALL_FEEDS]},
    "--order-feed": _FEEDS_ARG | {"choices": [feed.name for feed in ORDER_FEEDS]},
    "--profile": _PROFILE_ARG | {"default": refresh.Profile.PRODUCTION},
    "--all-of": _PROFILE_ARG | {"help": "load every table of this profile"},
    "--strict": {
        "action": "store_true",
        "help": "fail on malformed times and quantities",
    },
    "--run-at": _TIMESTAMP_ARG | {"help": "the run's day or time; by default now"},
    "--release": {"type": _release, "default": Run.version, "metavar": "X.Y.Z"},
    "--note": {"default": Run.note},
    "--run-date": _DATE_ARG | {"help": "by default today"},
    "--days": {"type": int, "default": 1, "help": "how many days to cover; 0 for all"},
    "--first-day": _DATE_ARG,
    "--last-day": _DATE_ARG,
    "--day": _DATE_ARG | {"nargs": "+", "default": ()},
    "--landed-since": _TIMESTAMP_ARG | {"help": "the time of the last refresh"},
    "--since": _TIMESTAMP_ARG
    | {"help": "by default the time of the last completed run"},
    "--settings": {
        "required": True,
        "type": Path,
        "help": "JSON file of a deployment's settings",
    },
    "--table": {
        "required": True,
        "nargs": "+",
        "choices": list(tables.get_date_partitioned_tables()),
    },
    "--file-mb": {
        "type": int,
        "default": TARGET_BYTES >> 20,
        "help": "the size to aim for",
    },
    "--with": {
        "dest": "arguments",
        "nargs": "+",
        "default": (),
        "metavar": "NAME=VALUE",
        "help": "the query's own arguments, such as run_date=2025-03-01",
    },
    "--database": {"dest": "jdbc_url", "required": True, "help": "JDBC address"},
    "--catalog-database": {
        "dest": "jdbc_url",
        "help": "JDBC address of seller_listings",
    },
    "--jdbc-schema": {"default": "public"},
    "--jdbc-properties": {
        "type": Path,
        "help": "JSON file with user, password and the like",
    },
    "--interval": {"help": 'such as "5 minutes"; by default stop when nothing is left'},
    "--output": {"help": "new folder for the result, as Parquet"},
    "--tables": {"help": "folder in which to keep the tables that the query stores"},
    "stream": {"choices": list(_STREAMS)},
    "query": {"choices": list(discover_queries()), "metavar": "NAME"},
}
_RUN_FLAGS = "--profile --run-at --release --note"
_JDBC_FLAGS = "--jdbc-schema --jdbc-properties"
_COMMANDS: dict[Callable[[Call], None], str] = {
    full_refresh: f"--source --target {_RUN_FLAGS} --strict",
    catch_up: f"--source --target --since {_RUN_FLAGS}",
    deploy: "--settings --run-at --release --note",
    compact: "--target --table --file-mb",
    rebuild_marts: f"--target {_RUN_FLAGS}",
    load_facts: "--source --target --feed --strict",
    extract: f"--source --target --feed --first-day --last-day --catalog-database {_JDBC_FLAGS}",
    transform: "--target --feed",
    resume: "--source --target --order-feed",
    refresh_days: "--source --target --order-feed --day --landed-since",
    load_postal: "--sheet --target",
    merge_postal: "--sheet --target",
    backfill_geo: "--sheet --target --first-day --last-day",
    check_freshness: "--source --run-date",
    quality_report: "--source --target --run-date --days",
    load_database: f"--target --feed --all-of --database {_JDBC_FLAGS}",
    export_summary: "--target",
    stream: "stream --landing --target --interval",
    query: "query --source --output --tables --with",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanemart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rules", type=Path, help="JSON file that overrides business rules"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job selected by ``argv`` and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.job(Call(spark or build_session(options.master), options))
    except LanemartError as error:
        log.error("%s", error)
        return 1
    return 0
