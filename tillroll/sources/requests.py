"""Validation of JSON scoring requests, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    forall,
    inline,
    isnotnull,
    json_array_length,
    lit,
    struct,
    when,
)

from tillroll.functions.json_values import evaluate_once, parse_json_strict, string
from tillroll.functions.numeric import is_finite
from tillroll.sources.schemas import MODEL_FEATURES

CONTENT_TYPE = "application/json"
OK = "ok"
UNSUPPORTED_TYPE = "unsupported_type"
BAD_BODY = "bad_body"


def is_accepted() -> Column:
    """Return a predicate matching parsed requests that can be scored."""
    return col("status") == OK


def parse_requests(
    requests_df: DataFrame, n_features: int = len(MODEL_FEATURES)
) -> DataFrame:
    """Add ``status`` ('ok' or the first validation error) and ``features`` (null unless 'ok').

    Most bodies are valid and take a fast path that parses them directly into a numeric array. Only
    the rest are validated step by step, which is several times more expensive.
    """
    body = col("request_body")
    features = parse_json_strict(body, "struct<features: array<double>>")["features"]
    validation_result = when(
        col("content_type") == CONTENT_TYPE,
        coalesce(
            _validate_features(features, n_features), _validate_body(body, n_features)
        ),
    ).otherwise(_reject(UNSUPPORTED_TYPE))
    # Filters can't be pushed below a generator, so downstream filters don't reparse the body.
    return requests_df.select("*", inline(array(validation_result)))


def _reject(reason: str) -> Column:
    return struct(lit(reason).alias("status"), lit(None).alias("features"))


def _validate_features(features: Column, n_features: int) -> Column:
    def accept_if_valid(values: Column) -> Column:
        is_valid = (array_size(values) == n_features) & forall(values, is_finite)
        return when(is_valid, struct(lit(OK).alias("status"), values.alias("features")))

    return evaluate_once(features, accept_if_valid)


def _validate_body(body: Column, n_features: int) -> Column:
    # Parsing as a string can't distinguish a JSON array from a string containing one.
    is_string = isnotnull(
        string(parse_json_strict(body, "struct<features: variant>")["features"])
    )

    def validate_document(document: Column) -> Column:
        length = json_array_length(document["features"])
        accepted_result = _validate_features(
            parse_json_strict(document["features"], "array<double>"), n_features
        )
        return (
            when(document.isNull(), _reject("bad_json"))
            .when(length.isNull() | is_string, _reject("no_features"))
            .when(length != n_features, _reject("wrong_length"))
            .otherwise(coalesce(accepted_result, _reject("bad_value")))
        )

    return evaluate_once(
        parse_json_strict(body, "struct<features: string>"), validate_document
    )


def validate_requests(
    requests_df: DataFrame, n_features: int = len(MODEL_FEATURES)
) -> DataFrame:
    """Parse requests and assign the service's status: 'ok', 'unsupported_type' or 'bad_body'.

    Request bodies can be large, so they are dropped here, before any shuffle.
    """
    status = col("status")
    return (
        parse_requests(requests_df, n_features)
        .withColumn(
            "status",
            when(status.isin(OK, UNSUPPORTED_TYPE), status).otherwise(BAD_BODY),
        )
        .drop("content_type", "request_body")
    )


def get_accepted_requests(
    requests_df: DataFrame, n_features: int = len(MODEL_FEATURES)
) -> DataFrame:
    """Return ``request_id``, ``received_at`` and ``features`` for requests that can be scored."""
    accepted_df = parse_requests(requests_df, n_features).filter(is_accepted())
    return accepted_df.select("request_id", "received_at", "features")


def with_named_features(
    parsed_df: DataFrame, feature_names: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Replace the ``features`` array with one named column per element."""
    feature_cols = {
        name: col("features")[index] for index, name in enumerate(feature_names)
    }
    return parsed_df.withColumns(feature_cols).drop("features")
