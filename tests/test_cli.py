from datetime import date, timedelta
from pathlib import Path

import pytest

from lanemart import tables
from lanemart.cli import main
from lanemart.feeds import B2C
from tests.support.compare import column, values
from tests.support.rows import DAY, make_lines_for_all_feeds, make_order_line

NEXT_DAY = date(2024, 3, 6)


@pytest.fixture
def source(source_of):
    correction = ("100002", "Alder East", "Northmark", "NM")
    return source_of(
        **make_lines_for_all_feeds(DAY, NEXT_DAY), postal_updates=[correction]
    )


@pytest.fixture
def run(spark, source, warehouse):
    """Return a CLI runner that replaces SOURCE and TARGET with the test's directories."""

    def run_command(command: str) -> int:
        resolved_command = command.replace("SOURCE", source.folder).replace(
            "TARGET", warehouse.root
        )
        return main(resolved_command.split(), spark)

    return run_command


@pytest.mark.parametrize(
    "command",
    [
        "check-freshness --source SOURCE --run-date 2024-06-01",
        "full-refresh --source SOURCE --target TARGET --profile staging --run-at 2024-06-01",
        "rebuild-marts --target TARGET",
        "catch-up --source SOURCE --target TARGET --since 2024-03-06 --run-at 2024-04-05",
        "load-facts --source SOURCE --target TARGET",
        "query full_refresh --source SOURCE --tables TARGET",
        "query quality_report --source SOURCE --tables TARGET --with run_date=soon",
    ],
)
def test_invalid_input_returns_exit_code_one(run, warehouse, command):
    assert run(command) == 1
    assert not Path(warehouse.root).exists()


def test_quality_report_defaults_to_previous_day(run, warehouse):
    assert (
        run("quality-report --source SOURCE --target TARGET --run-date 2024-03-07") == 0
    )
    assert column(warehouse.read(tables.QUALITY_REPORT), "ord_date") == [NEXT_DAY]


def test_stream_applies_rule_overrides(run, source, warehouse, tmp_path):
    source.lines(B2C).write.parquet(str(tmp_path / "landing" / B2C.source_table))
    (tmp_path / "rules.json").write_text(f'{{"start_day": "{NEXT_DAY}"}}')
    command = f"stream order-status --landing {tmp_path}/landing --target TARGET"
    assert run(f"--rules {tmp_path}/rules.json {command}") == 0
    assert column(warehouse.read(tables.ORDER_STATUS), "line_count") == [1]


def test_query_writes_result_to_output_path(spark, run, tmp_path):
    assert run(f"query dim_dates --source SOURCE --output {tmp_path}/days") == 0
    assert spark.read.parquet(f"{tmp_path}/days").count() == 4


def test_query_run_date_defaults_to_today_and_can_be_overridden(
    spark, run, source_of, tmp_path
):
    yesterday = date.today() - timedelta(days=1)
    command = f"query quality_report --source {source_of(**make_lines_for_all_feeds(DAY, yesterday)).folder}"
    assert run(f"{command} --output {tmp_path}/now") == 0
    assert run(f"{command} --output {tmp_path}/then --with run_date={NEXT_DAY}") == 0
    assert column(spark.read.parquet(f"{tmp_path}/now"), "ord_date") == [DAY, yesterday]
    assert column(spark.read.parquet(f"{tmp_path}/then"), "ord_date") == [DAY]


def test_query_applies_rule_overrides(run, source_of, warehouse, tmp_path):
    source = source_of(
        b2c_lines=[make_order_line(), make_order_line("o2", seller_np="qa")]
    )
    (tmp_path / "rules.json").write_text('{"staging_sellers": ["qa"]}')
    command = f"query b2c_fact --source {source.folder} --tables TARGET"
    assert run(f"--rules {tmp_path}/rules.json {command}") == 0
    assert column(warehouse.read(tables.B2C_FACT), "seller_np") == ["AppA"]
