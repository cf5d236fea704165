"""Strict parsing of incoming CSV records, and lossless CSV export."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillroll.functions.numeric import all_of, finite_or_null
from tillroll.sources.schemas import INVOICE_LINES_SCHEMA

HEADER = ",".join(INVOICE_LINES_SCHEMA.names)
MANDATORY_FIELDS = ("quantity", "invoice_date", "country")
OPTIONAL_NUMBERS = ("price", "customer_id")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = (
    rf"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(INVOICE_LINES_SCHEMA) - 1}}}"
)
_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files can't be split across tasks, so keep each file small.
RECORDS_PER_FILE = 1_000_000


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def parse_invoice_records(records_df: DataFrame) -> DataFrame:
    """Parse ``record_text``, adding ``status`` and the eight typed invoice line columns.

    The status is 'header', 'ok' or 'bad', and the typed columns are null unless it is 'ok'.
    Records are validated with a regex because Spark's CSV reader silently repairs stray quotes
    and parses numbers leniently, so it would accept malformed records.
    """
    record = concat(_null_unless_matches(col("record_text"), _RECORD_PATTERN), lit(","))
    fields = transform(
        regexp_extract_all(record, lit(f"({_FIELD_PATTERN}),")), _unquote
    )
    raw_cols = {
        name: col("fields")[index]
        for index, name in enumerate(INVOICE_LINES_SCHEMA.names)
    }
    id_integer_part = substring_index(
        _null_unless_matches(raw_cols["customer_id"], _DECIMAL_PATTERN), ".", 1
    )
    typed_cols = {
        **raw_cols,
        "quantity": _null_unless_matches(
            raw_cols["quantity"], _INTEGER_PATTERN
        ).try_cast("bigint"),
        "invoice_date": _null_unless_matches(
            raw_cols["invoice_date"], _TIMESTAMP_PATTERN
        ).try_cast("timestamp_ntz"),
        "price": finite_or_null(
            _null_unless_matches(raw_cols["price"], _DECIMAL_PATTERN).try_cast("double")
        ),
        "customer_id": id_integer_part.try_cast("bigint"),
    }
    is_valid = all_of(
        [col(name).isNotNull() for name in MANDATORY_FIELDS]
        + [raw_cols[name].isNull() | col(name).isNotNull() for name in OPTIONAL_NUMBERS]
    )
    status = (
        when(col("record_text") == HEADER, "header")
        .when(is_valid, "ok")
        .otherwise("bad")
    )
    parsed_df = (
        records_df.withColumn("fields", fields)
        .withColumns(typed_cols)
        .withColumn("status", status)
    )
    is_accepted = col("status") == "ok"
    return parsed_df.select(
        *records_df.columns,
        "status",
        *(when(is_accepted, col(name)).alias(name) for name in typed_cols),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, encoding null as an empty field and an empty string as ``""``."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)


def header_schema(
    spark: SparkSession, path: str, declared_schema: StructType
) -> StructType:
    """Build a schema from the CSV header, using declared types and defaulting to string."""
    file_schema = spark.read.options(**_CSV_OPTIONS).csv(path).schema
    return StructType(
        [
            (
                declared_schema[field.name]
                if field.name in declared_schema.names
                else field
            )
            for field in file_schema
        ]
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on a malformed record or header mismatch."""
    # Spark reads any value equal to the null marker as null, even if quoted. With a marker that
    # appears in no file, only empty fields become null, so empty strings are preserved.
    null_marker = uuid.uuid4().hex
    strict_options = {"multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options, nullValue=null_marker)
        .csv(path)
    )
