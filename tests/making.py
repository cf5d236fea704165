"""Helpers for building small input tables and inspecting job outputs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from tillroll.sources.schemas import INVOICE_LINES_SCHEMA, TABLE_SCHEMAS


def make_line(**changes: object) -> dict:
    """Build a default invoice line with the given field overrides."""
    defaults = {
        "invoice": "500001",
        "stock_code": "A1",
        "description": "blue mug",
        "quantity": 1,
        "invoice_date": datetime(2010, 6, 1, 12),
        "price": 10.0,
        "customer_id": 1,
        "country": "United Kingdom",
    }
    return defaults | changes


def make_message(message_id: int, **changes: object) -> dict:
    """Build a default live feed message with the given field overrides."""
    sent_at = datetime(2011, 11, 2, 12)
    return (
        make_line(message_id=message_id, invoice_date=sent_at, arrived_at=sent_at)
        | changes
    )


def request(request_id: int, body: str | None, **changes: object) -> dict:
    """Build a scoring request with the given body and field overrides."""
    defaults = {
        "request_id": request_id,
        "received_at": datetime(2011, 12, 1, 9, 30),
        "content_type": "application/json",
        "accept_type": "application/json",
        "request_body": body,
    }
    return defaults | changes


def make_request_body(values: Iterable[object]) -> str:
    """Serialize feature values as a JSON request body."""
    return json.dumps({"features": list(values)})


def to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table using the named table's schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def to_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Convert rows to a DataFrame using the named table's schema."""
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_lines_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of raw invoice lines."""
    return spark.createDataFrame(
        to_arrow_table("invoice_lines_y1", rows), INVOICE_LINES_SCHEMA
    )


def append_tables(data_dir: str | Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table in ``data_dir`` and return that directory."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read the rows of a Parquet table without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_json_file(data_dir: str | Path, filename: str) -> object:
    """Read and parse a JSON file."""
    return json.loads(Path(data_dir, filename).read_text())


def get_file_mtimes(data_dir: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under ``data_dir``."""
    data_files = (path for path in Path(data_dir).rglob("*.parquet") if path.is_file())
    return {
        str(path.relative_to(data_dir)): path.stat().st_mtime_ns for path in data_files
    }


def spy_on(monkeypatch: pytest.MonkeyPatch, target: object, name: str) -> list[tuple]:
    """Patch a function to record its arguments and call the original; return the call list."""
    calls, original = [], getattr(target, name)

    def record_call(*args: object) -> object:
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(target, name, record_call)
    return calls
