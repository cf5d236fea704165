"""Read and write Parquet tables.

A table named ``name`` is stored at ``<folder>/<name>.parquet``, so one job's output folder can be
the next job's input folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.concurrency import map_concurrently
from tillroll.sources import files
from tillroll.sources.delimited import header_schema, read_csv
from tillroll.sources.schemas import TABLE_SCHEMAS
from tillroll.sources.workspace import materialize

EXTRACTS = {"y1": "invoice_lines_y1", "y2": "invoice_lines_y2"}


class InputError(ValueError):
    """Raised when a job's input is missing, incomplete or invalid."""


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a Parquet file or a folder of Parquet files."""
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in ``folder``, even if only partially written."""
    return files.exists(spark, table_path(folder, name))


def require_table(spark: SparkSession, folder: str, name: str) -> None:
    """Raise ``InputError`` if the table does not exist in ``folder``."""
    if not has_table(spark, folder, name):
        raise InputError(f"no table at {table_path(folder, name)}")


def is_table_complete(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table has a ``_SUCCESS`` marker."""
    return files.exists(spark, f"{table_path(folder, name)}/_SUCCESS")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, raising ``InputError`` if a column is missing."""
    require_stored_columns(spark, folder, name)
    return read_parquet(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def read_finished(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an upstream job's table, raising ``InputError`` if the write did not complete."""
    if not is_table_complete(spark, folder, name):
        raise InputError(f"no completely written table at {table_path(folder, name)}")
    return read_table(spark, folder, name)


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Union the yearly extracts by column name, keeping duplicates."""
    return union_by_name(read_table(spark, folder, name) for name in EXTRACTS.values())


def read_extracts_with_source(spark: SparkSession, folder: str) -> DataFrame:
    """Union the yearly extracts, adding a ``source`` column that identifies each row's extract."""
    return union_by_name(
        read_table(spark, folder, name).withColumn("source", lit(source))
        for source, name in EXTRACTS.items()
    )


def csv_path(folder: str, name: str) -> str:
    """Return the path of a table stored as CSV."""
    return f"{folder}/{name}.csv"


def read_handed_over(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read and materialize a CSV table so it is fully parsed once, before any downstream use."""
    path = csv_path(folder, name)
    if not files.exists(spark, path) or files.exists(spark, f"{path}/_temporary"):
        raise InputError(f"no completely written files at {path}")
    df = read_csv(spark, path, header_schema(spark, path, TABLE_SCHEMAS[name]))
    require_columns(df, TABLE_SCHEMAS[name].names, path)
    return materialize(df.select(*TABLE_SCHEMAS[name].names))


def find_output(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of an upstream job's table, preferring Parquet to CSV, or None if absent."""
    paths = (table_path(folder, name), csv_path(folder, name))
    return next((path for path in paths if files.exists(spark, path)), None)


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an upstream job's table in the format that :func:`find_output` selects."""
    reader = read_finished if has_table(spark, folder, name) else read_handed_over
    return reader(spark, folder, name)


def find_customers_path(spark: SparkSession, folder: str) -> str:
    """Return the path of ``customer_features``, falling back to other shops' exported table."""
    return find_output(spark, folder, "customer_features") or table_path(
        folder, "customer_exports"
    )


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per customer, including the label and the candidate features."""
    if find_output(spark, folder, "customer_features"):
        return read_output(spark, folder, "customer_features")
    return read_table(spark, folder, "customer_exports")


def get_extract_signatures(spark: SparkSession, folder: str) -> list[str]:
    """Return a signature per extract that changes when the extract is replaced or appended to."""
    return [
        files.get_path_signature(spark, table_path(folder, name))
        for name in EXTRACTS.values()
    ]


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet data with all columns, including partition columns, in ``schema`` order."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*(f"`{name}`" for name in schema.names))
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Overwrite all data at ``path``, passing ``options`` to the ``DataFrameWriter``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**options).partitionBy(*partition_by).parquet(path)


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Overwrite the named table and read it back."""
    write_parquet(rows, table_path(folder, name), partition_by, **options)
    return read_parquet(rows.sparkSession, table_path(folder, name), rows.schema)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently and read them back, keyed by table name."""
    written = map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, written))


def overwrite_partitions(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and read back the full table."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(table_path(folder, name))
    return read_parquet(rows.sparkSession, table_path(folder, name), rows.schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reads start no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def require_columns(rows: DataFrame, required: Iterable[str], source_name: str) -> None:
    """Raise ``InputError`` listing any required columns that are missing from ``rows``."""
    present = set(rows.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise InputError(f"{source_name} lacks required columns: {', '.join(missing)}")


def require_stored_columns(spark: SparkSession, folder: str, name: str) -> None:
    """Validate that the table's data files, if any, contain all declared columns.

    Reading with an explicit schema would silently fill a missing column with nulls.
    """
    require_table(spark, folder, name)
    try:
        stored_df = spark.read.parquet(table_path(folder, name))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    else:
        require_columns(stored_df, TABLE_SCHEMAS[name].names, name)
