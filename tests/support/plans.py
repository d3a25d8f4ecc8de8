"""Looking at physical plans."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import redirect_stdout

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def get_physical_plan(result: DataFrame) -> str:
    """The formatted physical plan."""
    with redirect_stdout(io.StringIO()) as printed:
        result.explain("formatted")
    return printed.getvalue()


def count_scanned_files(result: DataFrame) -> list[tuple[str, int]]:
    """Run `result`, and return the table and the number of files of each of its scans."""
    found = []
    for node in _find_executed_nodes(result, "FileSourceScanExec"):
        table = (
            node.relation()
            .location()
            .rootPaths()
            .head()
            .getName()
            .removesuffix(".parquet")
        )
        found.append((table, node.metrics().apply("numFiles").value()))
    return sorted(found)


def measured(result: DataFrame, operator: str, metric: str) -> list[int]:
    """Run `result`, and return `metric` of each step whose class name ends in `operator`."""
    return [
        node.metrics().apply(metric).value()
        for node in _find_executed_nodes(result, operator)
    ]


def _find_executed_nodes(result: DataFrame, operator: str) -> Iterator[JavaObject]:
    result.collect()
    waiting = [result._jdf.queryExecution().executedPlan()]
    while waiting:
        node = waiting.pop()
        kind, children = node.getClass().getSimpleName(), node.children()
        waiting += [children.apply(n) for n in range(children.size())]
        if kind == "AdaptiveSparkPlanExec":
            waiting.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            waiting.append(node.plan())
        elif kind.endswith(operator):
            yield node
