"""The scheduled, config-driven job that builds dashboard tables from catalog source tables."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from lanemart import tables
from lanemart.errors import ConfigurationError, MissingTableError
from lanemart.feeds import ALL_FEEDS
from lanemart.plans.manifest import Run, record_run
from lanemart.plans.quality import append_quality_report, check_freshness
from lanemart.plans.refresh import Profile, Tables, rebuild_all
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.session import run_each
from lanemart.sources.catalog import CatalogSchema
from lanemart.sources.source import POSTAL_SHEET, Source

SOURCE_TABLES = (*(feed.source_table for feed in ALL_FEEDS), POSTAL_SHEET)


@dataclass(frozen=True)
class Deployment:
    """Configuration for a deployment.

    ``sources`` maps each of the `SOURCE_TABLES` to its name in the catalog. ``target_folder`` is
    where ``target_schema`` is created if it does not exist; by default the catalog picks the
    location.
    """

    sources: Mapping[str, str]
    target_schema: str
    profile: Profile
    rules: Rules = DEFAULT_RULES
    target_folder: str | None = None

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse a JSON object with this class's fields, where ``rules`` holds rule overrides."""
        settings = json.loads(text)
        rules = Rules.from_json(json.dumps(settings.pop("rules", {})))
        try:
            return cls(
                **settings
                | {"profile": Profile(settings.get("profile")), "rules": rules}
            )
        except (TypeError, ValueError) as error:
            raise ConfigurationError(f"unusable settings: {error}") from error


def run_deployment(spark: SparkSession, deployment: Deployment, run: Run) -> Tables:
    """Publish the profile's tables, append yesterday's quality report, and return the tables.

    A missing source table or a stale feed fails the run before the schema is created.
    Rerunning adds no duplicate rows.
    """
    for table in SOURCE_TABLES:
        if table not in deployment.sources:
            raise ConfigurationError(f"the settings name no source for {table}")
        if not spark.catalog.tableExists(deployment.sources[table]):
            raise MissingTableError(
                f"the catalogue has no table {deployment.sources[table]}"
            )
    source = Source(spark, table_names=deployment.sources)
    check_freshness(source, run.at.date())

    target = CatalogSchema(spark, deployment.target_schema)
    warehouse = target.create(deployment.target_folder)
    stored = rebuild_all(source, warehouse, deployment.profile, deployment.rules)
    stored[tables.QUALITY_REPORT] = append_quality_report(
        source, warehouse, run.at.date()
    )
    run_each(spark, lambda table: target.register(warehouse, table), stored)
    record_run(warehouse, run, stored)
    target.register(warehouse, tables.RUN_MANIFEST)
    return {table: target.read(table) for table in stored}
