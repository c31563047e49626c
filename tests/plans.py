"""Helpers for inspecting executed Spark query plans."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))


def executed_plan_nodes(df: DataFrame, name_prefix: str) -> list[JavaObject]:
    """Execute the query and return the plan nodes whose names start with ``name_prefix``."""
    fresh_jdf = df.select("*")._jdf
    fresh_jdf.collectAsList()
    nodes = _walk_plan(fresh_jdf.queryExecution().executedPlan())
    return [node for node in nodes if node.nodeName().startswith(name_prefix)]


def count_files_read(df: DataFrame) -> int:
    """Return the number of Parquet files the query scans after partition pruning."""
    return sum(
        scan.metrics().apply("numFiles").value()
        for scan in executed_plan_nodes(df, "Scan parquet")
    )


def with_read_counter(df: DataFrame, column: str) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator counting source rows read by all later queries."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(_):
        read_counter.add(1)
        return True

    return df.where(count_row(column)), read_counter


def wide_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle with more than 20 columns."""
    wide_exchanges = (
        node
        for node in executed_plan_nodes(df, "Exchange")
        if node.output().size() > 20
    )
    return [
        node.metrics().apply("shuffleRecordsWritten").value() for node in wide_exchanges
    ]
