"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import gzip
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.made_up import COLUMNS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("set TimeZone = 'UTC'")
        for name in COLUMNS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_arrow_table(data: DataFrame | pd.DataFrame | pa.Table | dict) -> pa.Table:
    if isinstance(data, DataFrame):
        return data.toArrow()
    if isinstance(data, dict):
        return pa.table(
            {name: pa.array(values, from_pandas=True) for name, values in data.items()}
        )
    return (
        pa.Table.from_pandas(data, preserve_index=False)
        if isinstance(data, pd.DataFrame)
        else data
    )


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def assert_rows_equal(
    actual, expected, *key_cols: str, rtol: float = 1e-7, atol: float = 1e-9
) -> None:
    """Assert equal columns and rows, sorted by ``key_cols`` (default: all non-float columns)."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in key_cols or exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values, expected_values = (
            actual[name].to_pylist(),
            expected[name].to_pylist(),
        )
        if name not in exact_cols:
            # Use only relative tolerance for p-values; otherwise any two tiny values would match.
            column_atol = 0 if name.endswith(("p_value", "pvalue", "min_p")) else atol
            np.testing.assert_allclose(
                np.array(actual_values, float),
                np.array(expected_values, float),
                rtol,
                column_atol,
                err_msg=name,
            )
            actual_values, expected_values = (
                [value is None for value in values]
                for values in (actual_values, expected_values)
            )
        mismatches = [
            (row, a, b)
            for row, (a, b) in enumerate(zip(actual_values, expected_values))
            if a != b
        ]
        assert (
            not mismatches
        ), f"{name} differs in {len(mismatches)} rows, first {mismatches[0]}"


def read_lines(path: Path) -> list[str]:
    content = path.read_bytes()
    text = (gzip.decompress(content) if path.suffix == ".gz" else content).decode()
    return text.split("\n")[:-1]


def assert_eigenpairs(
    scores: pd.DataFrame, relationship_matrix: np.ndarray, tolerance: float
) -> None:
    """Assert that ``scores`` holds the leading eigenpairs of ``relationship_matrix``.

    ``scores`` must have one row per sample and component, sorted in that order.
    """
    expected = np.linalg.eigvalsh(relationship_matrix)[::-1][:20]
    expected = expected[expected >= 1e-6]
    vectors = scores.score.to_numpy().reshape(len(relationship_matrix), len(expected))
    values, variance_pct = (
        scores[["eigenvalue", "variance_pct"]].to_numpy()[: len(expected)].T
    )
    np.testing.assert_allclose(values, expected, rtol=tolerance)
    np.testing.assert_allclose(variance_pct, 100 * values / values[:10].sum())
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-6)
    assert (
        np.linalg.norm(relationship_matrix @ vectors - vectors * values, axis=0)
        <= tolerance * values
    ).all()
