"""Tests that approximate reports stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_tables_equal, run_sql
from tillroll.operators import sketches
from tillroll.plans import approximate, cleaning_sql, customers_sql
from tillroll.sources.schemas import CANDIDATE_FEATURES

DISTINCT_COUNT_COLUMNS = {
    "n_customers": "customer_id",
    "n_products": "stock_code",
    "n_invoices": "invoice",
    "n_countries": "country",
}


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_approx_count(estimate, values):
    exact_count = values.nunique()
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    assert (estimate == 0) == (exact_count == 0)


def assert_approx_quantile(estimate, values, probability, rank_error):
    assert (values < estimate).sum() <= (probability + rank_error) * len(values)
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values)


def test_distinct_counts_per_month_and_across_months(spark, data_dir, out_dir):
    raw_pdf = run_sql(cleaning_sql.RAW_LINES, data_dir).to_pandas()
    lines_by_period = dict(
        list(raw_pdf.groupby(raw_pdf.invoice_date.dt.strftime("%Y-%m")))
    ) | {"all": raw_pdf}
    rows = approximate.approx_raw_overview(spark, data_dir, out_dir).collect()
    assert sorted(row.period for row in rows) == sorted(lines_by_period)

    sketches_df = spark.read.parquet(f"{out_dir}/monthly_sketches.parquet")
    annual_row = sketches.estimate_distinct_counts(
        sketches_df.where(col("period").startswith("2010"))
    ).first()
    cases = [(row, lines_by_period[row.period]) for row in rows]
    for row, lines in [
        *cases,
        (annual_row, raw_pdf[raw_pdf.invoice_date.dt.year == 2010]),
    ]:
        assert row.n_rows == len(lines)
        for count_column, source_column in DISTINCT_COUNT_COLUMNS.items():
            assert_approx_count(row[count_column], lines[source_column])


def test_amount_quantiles(spark, data_dir):
    amounts = run_sql(f"{cleaning_sql.WITH_CLEAN} SELECT amount FROM valid", data_dir)[
        0
    ].to_numpy()
    rows = approximate.approx_amount_quantiles(spark, data_dir).collect()
    assert [row.level for row in rows] == ["p50", "p95", "p999"]
    for row, probability in zip(rows, [0.5, 0.95, 0.999]):
        assert row.n_lines == len(amounts)
        if len(amounts) == 0:
            assert (row.estimate, row.n_above) == (None, 0)
            continue
        assert row.estimate in amounts
        assert row.n_above == (amounts > row.estimate).sum()
        assert_approx_quantile(row.estimate, amounts, probability, 0.0001)


def test_rfm_scores(spark, data_dir):
    approx_scores = approximate.approx_rfm_scores(spark, data_dir).toArrow()
    exact_scores = run_sql(customers_sql.CUSTOMER_RFM_SCORES, data_dir)
    assert approx_scores.schema.types == exact_scores.schema.types
    assert_tables_equal(approx_scores.select(range(4)), exact_scores.select(range(4)))

    rfm_pdf = approx_scores.to_pandas()
    assert (
        rfm_pdf.rfm_score == rfm_pdf.r_score + rfm_pdf.f_score + rfm_pdf.m_score
    ).all()
    measures = (rfm_pdf.recency_days, rfm_pdf.frequency, rfm_pdf.monetary)
    for values, quintiles in zip(
        measures, (6 - rfm_pdf.r_score, rfm_pdf.f_score, rfm_pdf.m_score)
    ):
        for quintile in range(1, 5):
            upper_bound = values[quintiles <= quintile].max()
            assert ((values <= upper_bound) == (quintiles <= quintile)).all()
            assert_approx_quantile(upper_bound, values, quintile / 5, 0.005)


def test_training_profile(spark, data_dir):
    exports_pdf = pd.read_parquet(f"{data_dir}/customer_exports.parquet").astype(float)
    rows = approximate.approx_training_profile(spark, data_dir).collect()
    assert sorted(row.feature for row in rows) == sorted(CANDIDATE_FEATURES)
    for row in rows:
        values = exports_pdf[row.feature].loc[np.isfinite]
        if values.empty:
            assert row[1:] == (0, *[None] * 8)
            continue
        expected_stats = values.agg(["count", "mean", "std", "min", "max"])
        assert row[1:6] == pytest.approx(expected_stats.tolist())
        for column, probability in approximate.PROFILE_QUANTILES.items():
            assert row[column] in set(values)
            assert_approx_quantile(row[column], values, probability, 0.001)


def test_customer_variety(spark, data_dir):
    clean_pdf = run_sql(cleaning_sql.CLEAN_INVOICE_LINES, data_dir).to_pandas()
    lines_by_customer = dict(list(clean_pdf.groupby("customer_id")))
    rows = approximate.approx_customer_variety(spark, data_dir).collect()
    assert sorted(row.customer_id for row in rows) == sorted(lines_by_customer)
    for row in rows:
        lines = lines_by_customer[row.customer_id]
        assert (row.n_lines, row.total_spend) == (
            len(lines),
            pytest.approx(lines.amount.sum()),
        )
        assert max(row.n_invoices, row.n_products, row.n_descriptions) <= row.n_lines
        assert_approx_count(row.n_invoices, lines.invoice)
        assert_approx_count(row.n_products, lines.stock_code)
        assert_approx_count(row.n_descriptions, lines.description)
        assert_approx_quantile(row.median_amount, lines.amount, 0.5, 0.01)
