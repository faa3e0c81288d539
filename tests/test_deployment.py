"""Tests for the scheduled job, invoked through the CLI."""

import json
from datetime import date, timedelta
from pathlib import Path
from uuid import uuid4

import pytest

from lanemart.cli import main
from lanemart.plans.deployment import SOURCE_TABLES
from tests.support.compare import column, values
from tests.support.rows import make_lines_for_all_feeds, make_order_line

TODAY = date.today()
YESTERDAY = TODAY - timedelta(days=1)
LAST_MONTH = TODAY - timedelta(weeks=4)


@pytest.fixture
def settings(spark, source_of, tmp_path) -> dict:
    feeds = make_lines_for_all_feeds(
        LAST_MONTH, LAST_MONTH + timedelta(days=1), YESTERDAY, TODAY
    )
    feeds["b2c_lines"].append(make_order_line("o2", YESTERDAY, seller_np="qa"))
    source_dir = source_of(**feeds).folder
    suffix = uuid4().hex
    for table in SOURCE_TABLES:
        spark.read.parquet(f"{source_dir}/{table}.parquet").createTempView(
            f"{table}_{suffix}"
        )
    return {
        "sources": {table: f"{table}_{suffix}" for table in SOURCE_TABLES},
        "target_schema": f"dashboard_{suffix}",
        "target_folder": str(tmp_path / "the dashboard's tables"),
        "profile": "production",
        "rules": {"start_day": str(YESTERDAY), "staging_sellers": ["qa"]},
    }


@pytest.fixture
def deploy(spark, tmp_path):
    def run_deploy(settings: dict, *options: str) -> int:
        (tmp_path / "settings.json").write_text(json.dumps(settings))
        return main(
            ["deploy", "--settings", str(tmp_path / "settings.json"), *options], spark
        )

    return run_deploy


def test_invalid_settings_and_stale_feeds_fail_before_any_write(
    spark, settings, deploy
):
    for missing_key in ("sources", "target_schema", "profile"):
        assert (
            deploy(
                {key: value for key, value in settings.items() if key != missing_key}
            )
            == 1
        )
    assert deploy(settings | {"sources": {}}) == 1
    assert (
        deploy(settings | {"sources": settings["sources"] | {"b2b_lines": "nowhere"}})
        == 1
    )
    assert deploy(settings, "--run-at", str(TODAY + timedelta(days=200))) == 1
    assert not spark.catalog.databaseExists(settings["target_schema"])
    assert not Path(settings["target_folder"]).exists()
