"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.sources.schemas import MODEL_FEATURES, TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                # Without can_have_nan, DuckDB infers from Parquet statistics that there are no NaNs.
                scan = f"read_parquet('{source}', can_have_nan = true)"
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {scan}")
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors can't reorder them."""
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )

    def sort_key(row: tuple) -> list[str]:
        values = (row[i] for i in column_order)
        return [
            f"{value:.7g}" if isinstance(value, float) else repr(value)
            for value in values
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names, types and rows."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    row_pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    mismatches = [pair for pair in row_pairs if not all(map(_values_match, *pair))]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and expected: {mismatches[:2]}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that a result matches the output of a DuckDB query on the same tables."""
    assert_tables_equal(actual, run_sql(sql, data_dir))


def read_valid_customers(
    data_dir: str, features: Sequence[str] = MODEL_FEATURES
) -> pd.DataFrame:
    """Read exported customers with positive spend and finite features, indexed by customer ID."""
    customers = pd.read_parquet(f"{data_dir}/customer_exports.parquet").set_index(
        "customer_id"
    )
    values = customers[["total_spend", *features]].astype(float).sort_index()
    return values[np.isfinite(values).all(axis=1) & (values.total_spend > 0)]


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    """Compute R-squared, the fraction of variance in ``actual`` explained by ``predicted``."""
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def log_r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    """Compute R-squared on log1p-transformed values."""
    return r_squared(np.log1p(actual), np.log1p(predicted))
