"""Helpers for comparing job output with reference implementations."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fieldmark.plans import shared_sql


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against a directory of Parquet tables."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""

    def sort_key(row: dict) -> list[str]:
        return [
            repr(value) for value in row.values() if not isinstance(value, float | None)
        ]

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-11)
            if isinstance(value, float)
            else value
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: approx_if_float(value) for name, value in expected_row.items()
            }


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the SQL query result."""
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_physical_plan(df) -> str:
    """Return the physical plan of a DataFrame as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def load_parsed_checklists(tables_dir: str, cte_name: str = "examples") -> pd.DataFrame:
    """Load the ``examples`` or ``usable`` rows as parsed by DuckDB, with features in ``v``."""
    sql = f"""
        WITH {shared_sql.CHECKLISTS}
        SELECT *, {shared_sql.BUCKET} AS bucket, {shared_sql.FOLD} AS fold
        FROM {cte_name} ORDER BY delivery_id"""
    return run_sql(sql, tables_dir).to_pandas()


def mean_log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean log loss from logits, using the natural logarithm."""
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def compute_min_log_loss(
    features: np.ndarray, labels: np.ndarray, intercept: bool = False
) -> float:
    """Compute the minimum logistic regression loss using Nesterov momentum on whitened features."""
    design = features[:, np.ptp(features, axis=0) > 0]
    if intercept:
        design = np.c_[design, np.ones(len(design))]
    basis, singular_values, _ = np.linalg.svd(
        design / np.abs(design).max(axis=0), full_matrices=False
    )
    basis = basis[:, singular_values > 1e-9 * singular_values[0]]
    weights = prev_weights = np.zeros(basis.shape[1])
    for step in range(3000):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        probabilities = 0.5 + 0.5 * np.tanh(basis @ lookahead / 2)
        prev_weights = weights
        weights = lookahead - 4 * basis.T @ (probabilities - labels)
    return mean_log_loss(basis @ weights, labels)
