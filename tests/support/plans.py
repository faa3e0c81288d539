"""Helpers for inspecting Spark query plans."""

import contextlib
import io
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextlib.contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plan of every query run in the block."""

    def iter_executions() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    plans = []
    previous_execution_id = next((e.executionId() for e in iter_executions()), -1)
    original_mode = spark.conf.get("spark.sql.ui.explainMode")
    spark.conf.set("spark.sql.ui.explainMode", "formatted")
    try:
        yield plans
    finally:
        spark.conf.set("spark.sql.ui.explainMode", original_mode)
    for execution in iter_executions():
        if execution.executionId() <= previous_execution_id:
            break
        plans.append(execution.physicalPlanDescription())


def count_table_scans(plans: list[str], path: str) -> int:
    """Count the plans captured by `executed_plans` that scan the table at ``path``."""
    return sum(f"Location: InMemoryFileIndex [file:{path}]" in plan for plan in plans)


def count_shuffles_per_write(plans: list[str], output_dir: str) -> list[int]:
    """Count the shuffles in each plan from `executed_plans` that writes to ``output_dir``."""
    write_plans = (plan for plan in plans if f"Arguments: file:{output_dir}, " in plan)
    plan_trees = (
        plan.split("\n\n")[0].split("== Initial Plan ==")[-1] for plan in write_plans
    )
    return [len(re.findall(r"\bExchange \(", tree)) for tree in plan_trees]
