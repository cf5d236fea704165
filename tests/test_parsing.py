"""Fuzz tests comparing the JSON and CSV parsers with pure-Python reference implementations.

All inputs, including the malformed ones, are synthetic.
"""

import csv
import json
import math
import random
import re
from collections import Counter
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.awkward import EDGE_CASE_STRINGS
from tests.comparing import assert_tables_equal
from tests.making import (
    to_dataframe,
    make_request_body,
    make_line,
    make_lines_df,
    request,
)
from tillroll.sources import delimited
from tillroll.sources.requests import parse_requests
from tillroll.sources.schemas import INVOICE_LINES_SCHEMA


def mutate_text(text, alphabet, n_copies):
    """Yield copies of ``text`` with up to three characters deleted, replaced or inserted."""
    rng = random.Random(11)
    for _ in range(n_copies):
        characters = list(text)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(characters) + 1)
            characters[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        yield "".join(characters)


def validate_request_body(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return "bad_json", None
    if not isinstance(document, dict):
        return "bad_json", None
    values = document.get("features")
    if not isinstance(values, list):
        return "no_features", None
    if len(values) != 16:
        return "wrong_length", None
    if not all(isinstance(value, float) and math.isfinite(value) for value in values):
        return "bad_value", None
    return "ok", values


def test_request_validation_matches_strict_json_parser(spark):
    valid_body = make_request_body([7, *range(15)])
    first_values = [
        "NaN",
        "-Infinity",
        "1e999",
        "1E-999",
        "01",
        "+1",
        ".5",
        "5.",
        "0x1",
        "9" * 50,
    ]
    first_values += [
        "0." + "3" * 60,
        "123456789.123456789",
        '{"a": 1, "a": 2}',
        "9" * 400,
    ]
    first_values += ['"7"', '"NaN"', '""', "null", "true", "[7]"]
    bodies = [
        *(valid_body.replace("7", value, 1) for value in first_values),
        *(valid_body[:length] for length in range(len(valid_body))),
        *(valid_body + suffix for suffix in (" \n", ",", "}", "]", "x", "\0")),
        *(valid_body + suffix for suffix in (valid_body, ', "value": {}', "],[1")),
        *(prefix + valid_body for prefix in ("\t", "\ufeff", "[", "// note\n")),
        valid_body.replace('"', "'"),
        valid_body.replace("[", '"[').replace("]", ']"'),
        valid_body.replace("]", ",]"),
        valid_body.replace("feat", "f\\u0065at"),
        valid_body.replace("{", '{"features": 1, '),
        valid_body.replace("}", ', "features": null}'),
        valid_body.replace("}", ', "features": 1}'),
        valid_body.replace("}", ', "other": {"a": 1, "a": 2}, "unparsed": "x"}'),
        valid_body.replace("}", ', "other": NaN}'),
        valid_body.replace("}", ', "other": "tab\there"}'),
        valid_body.replace("}", ', "other": "\\x"}'),
        *mutate_text(
            valid_body.replace("}", ', "note": "a\\"b"}'), '{}[]",:.-e019 \\\n', 4000
        ),
    ]
    requests_df = to_dataframe(
        spark, "score_requests", map(request, range(len(bodies)), bodies)
    )
    parsed = parse_requests(requests_df).collect()
    actual = {row.request_body: (row.status, row.features) for row in parsed}
    assert {
        body: result
        for body, result in actual.items()
        if result != validate_request_body(body)
    } == {}
    assert len({status for status, _ in actual.values()}) == 5


def split_csv_strict(text):
    """Split a CSV record into fields, or return None if they do not round-trip to ``text``."""
    try:
        fields = next(csv.reader([text], strict=True))
    except csv.Error:
        return None
    remaining = text + ","
    for field in fields:
        quoted = '"' + field.replace('"', '""') + '",'
        serialized = (
            quoted if remaining.startswith('"') or '"' in field else field + ","
        )
        if not remaining.startswith(serialized):
            return None
        remaining = remaining.removeprefix(serialized)
    return [field or None for field in fields]


def parse_typed_record(text):
    def require_match(field, pattern):
        return re.fullmatch(pattern, field, re.ASCII)[0]

    try:
        invoice, code, description, quantity, time, price, customer, country = (
            split_csv_strict(text)
        )
        return (
            invoice,
            code,
            description,
            int(require_match(quantity, r"-?\d+")),
            datetime.fromisoformat(
                require_match(time, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
            ),
            price and float(require_match(price, r"-?\d+(\.\d+)?")),
            customer and int(float(require_match(customer, r"-?\d+(\.\d+)?"))),
            require_match(country, r".+"),
        )
    except (TypeError, ValueError):
        return (None,) * 8


def test_record_parsing_matches_strict_csv_parser(spark):
    valid_record = (
        '500001,A1,"mug, ""blue""",-12,2012-02-29 23:59:50,1.25,"17.9",Norway'
    )
    texts = [
        valid_record,
        valid_record.replace("mug", '""' * 50_000),
        *mutate_text(valid_record, '",-.0469 :e\\\u00a3', 5000),
    ]
    records_df = to_dataframe(
        spark, "invoice_csv", ({"record_text": text} for text in texts)
    )
    parsed = delimited.parse_invoice_records(records_df).collect()
    assert [
        row for row in parsed if row[-8:] != parse_typed_record(row.record_text)
    ] == []
    assert all((row.status == "ok") == (row.country is not None) for row in parsed)
    assert min(Counter(row.status for row in parsed).values()) > 500


def test_csv_round_trip_preserves_values(spark, out_dir):
    texts = [*EDGE_CASE_STRINGS, *mutate_text("a,b", '",\\\n\r #\0', 1500)]
    rows = [
        make_line(invoice=text, description=text, country=text) for text in texts
    ] + [
        make_line(price=price, invoice_date=datetime(2010, 3, 14, 2, 30, 0, 123456))
        for price in (0.1 + 0.2, 1e-300, 1e22, None)
    ]
    lines_df = make_lines_df(spark, rows)
    delimited.write_csv(lines_df, out_dir)
    assert Counter(
        delimited.read_csv(spark, out_dir, INVOICE_LINES_SCHEMA).collect()
    ) == Counter(lines_df.collect())


def test_read_csv_rejects_mismatched_header(spark, out_dir):
    lines_df = make_lines_df(spark, [make_line()])
    delimited.write_csv(lines_df, out_dir)
    assert_tables_equal(
        delimited.read_csv(spark, out_dir, INVOICE_LINES_SCHEMA), lines_df
    )
    delimited.write_csv(lines_df.withColumnRenamed("invoice", "order"), out_dir)
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        delimited.read_csv(spark, out_dir, INVOICE_LINES_SCHEMA).collect()
