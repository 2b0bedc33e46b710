"""Helpers for comparing a job's output with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a relative ``tolerance``."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name for field in expected.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in expected.column_names if name not in exact_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_cols:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        ), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=tolerance,
            atol=1e-11,
            err_msg=name,
        )


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-8
) -> None:
    assert_same_rows(actual_df.toArrow(), run_sql(sql, data_dir), tolerance)


def fetch_sql_rows(sql: str, data_dir: str) -> list[dict]:
    return run_sql(sql, data_dir).to_pylist()


def auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (default, non-default) pairs, counting ties as half."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def iter_operator_metrics(df: DataFrame) -> Iterator[tuple[str, dict[str, int]]]:
    """Run the query and yield the name and metrics of each operator in its final physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, metrics, children = (
            node.getClass().getSimpleName(),
            node.metrics().toSeq(),
            node.children(),
        )
        yield name, {
            metrics.apply(i)._1(): metrics.apply(i)._2().value()
            for i in range(metrics.size())
        }
        if name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack += [children.apply(i) for i in range(children.size())]


def sum_operator_metric(df: DataFrame, operator: str, metric_name: str) -> int:
    """Run the query and sum a metric across all operators of the given type."""
    return sum(
        metrics[metric_name]
        for name, metrics in iter_operator_metrics(df)
        if name == operator
    )
