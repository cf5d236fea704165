"""Tests for error-prone edge cases, using hand-calculated expected values."""

import math
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.making import make_line, make_lines_df
from tillroll.functions import numeric, shop_time
from tillroll.functions.segments import recommendation_columns
from tillroll.operators import cleaning, distributions
from tillroll.sources.schemas import DOUBLE, schema_of
from tillroll.sources.tables import create_literal_df


def make_values_df(spark, values):
    return create_literal_df(spark, zip(values), schema_of(value=DOUBLE))


def test_segment_lower_bounds_are_inclusive_and_applied_before_rounding(spark):
    spends = [-1.0, 499.999, 500.0, 1999.99, 2000.0, 5000.0, None]
    assert make_values_df(spark, spends).select(
        recommendation_columns(col("value"))
    ).collect() == [
        (-1.0, "Standard", "Regular communication"),
        (500.0, "Standard", "Regular communication"),
        (500.0, "Medium Value", "Send standard offer"),
        (1999.99, "Medium Value", "Send standard offer"),
        (2000.0, "High Value", "Send premium offer"),
        (5000.0, "VIP", "Assign dedicated account manager"),
        (None, None, None),
    ]


def test_counts_full_elapsed_days_and_starts_weeks_on_monday(spark):
    monday = shop_time.timestamp_ntz_lit(datetime(2024, 1, 1, 23))
    wednesday = shop_time.timestamp_ntz_lit(datetime(2024, 1, 3, 22, 59, 59))
    date_parts = shop_time.calendar_columns(monday).values()
    row = (
        spark.range(1)
        .select(shop_time.full_days_between(monday, wednesday), *date_parts)
        .first()
    )
    assert row == (1, 2024, 1, 0, 23, 0, 1)


@pytest.mark.parametrize(
    ("values", "skew"),
    [([1, 2, 2.5, 10, 40], 1.9972141079), ([0.1] * 7, 0.0), ([1, 2], None)],
)
def test_skewness_is_corrected_for_bias(spark, values, skew):
    assert make_values_df(spark, values).agg(
        numeric.adjusted_skewness("value")
    ).first()[0] == (pytest.approx(skew))


def test_max_value_falls_in_last_bin(spark):
    bounds = {"low": lit(0.0), "high": lit(4.0), "n_bins": lit(4)}
    histogram_df = distributions.compute_histogram(
        make_values_df(spark, [0, 2, 3, 4]).withColumns(bounds), [], "n"
    )
    assert histogram_df.collect() == [
        (0, 0, 1, 1),
        (1, 1, 2, 0),
        (2, 2, 3, 1),
        (3, 3, 4, 2),
    ]


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        (make_line(customer_id=None, invoice="C1", quantity=0), "customer"),
        (make_line(invoice="C1", quantity=0), "cancelled"),
        (make_line(quantity=0, price=None), "quantity"),
        (make_line(price=math.nan, country="France"), "price"),
        (make_line(price=10.01, country="France"), "outlier"),
        (make_line(country="United Kingdom "), "country"),
        *((make_line(invoice=invoice), None) for invoice in (None, "c9", " C9")),
    ]
    raw_df = make_lines_df(spark, (line for line, _ in cases))
    reasons = raw_df.select(
        cleaning.first_failed_rule(cleaning.build_cleaning_rules(cutoff=10.0))
    ).collect()
    assert reasons == [(reason,) for _, reason in cases]


def test_outlier_cutoff_is_computed_before_country_filter(spark):
    domestic_lines = [make_line(price=1.0), make_line(price=50.0)]
    assert cleaning.get_clean_lines(make_lines_df(spark, domestic_lines)).count() == 1
    all_lines = [*domestic_lines, make_line(price=900.0, country="France")]
    assert cleaning.get_clean_lines(make_lines_df(spark, all_lines)).count() == 2
