"""Tests for quality metrics, likelihood-ratio scoring and quality filtering."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    to_dataframe,
    to_multiset,
    make_edge_case_documents,
    generate_text,
)
from tillroll.llm import queries
from tillroll.llm.corpus import read_corpus
from tillroll.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    evaluate_quality,
)


def make_numbered_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_quality_metrics_match_brute_force(spark, small_dir):
    texts = [
        make_numbered_text(0, 19),
        make_numbered_text(0, 20),
        f"{make_numbered_text(0, 85)} {make_numbered_text(0, 15)}",
        f"{make_numbered_text(0, 84)} {make_numbered_text(0, 15)}",
        "a " * 8,
        "a " * 9,
        "a b c " * 20_000,
        "x\n \n \nx\nx \n\n#*$%&|<>@\nx",
    ]
    docs = [
        *enumerate(texts),
        *make_edge_case_documents(),
        *corpora.read_documents(small_dir),
    ]
    rows = evaluate_quality(to_dataframe(spark, docs), QualityModel((0,))).collect()
    expected = Counter(
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in docs
    )
    assert Counter(row[:7] for row in rows) == expected
    assert all(row.kept != row.base_failed for row in rows)


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    docs_df = to_dataframe(spark, [(n, "good" if n < 30 else "bad") for n in range(40)])
    model = fit_quality_model(docs_df, docs_df.where("doc_id < 20"), smoothing=1.0)
    scores = dict(docs_df.select("text", model.score(col("text"))).collect())
    assert scores == pytest.approx(
        {"good": math.log(21 / 16), "bad": math.log(1 / 6)}, abs=1e-3
    )


def test_model_separates_held_out_documents_by_quality(spark, medium_dir):
    docs_df = read_corpus(spark, medium_dir)
    trusted_df = queries.get_trusted_doc_ids(spark, medium_dir).where("doc_id % 2 = 0")
    report_pdf = evaluate_quality(
        docs_df, fit_quality_model(docs_df, trusted_df)
    ).toPandas()
    held_out_pdf = report_pdf.merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    ).query("doc_id % 2 == 1")
    assert held_out_pdf.query("quality == 1 and not base_failed").kept.all()
    assert held_out_pdf.query("quality == 0").kept.mean() < 0.1


def test_filter_matches_quality_report(spark):
    # Synthetic low-quality text: every word is followed by a run of symbols.
    low_quality_docs = [
        (n, generate_text(n, 80).replace(" ", "### ")) for n in range(100, 110)
    ]
    docs_df = to_dataframe(
        spark,
        [
            *((n, generate_text(n, 80)) for n in range(100)),
            *low_quality_docs,
            *make_edge_case_documents(),
        ],
    )
    model = fit_quality_model(docs_df, docs_df.where("doc_id < 100"), max_trusted=60)
    filtered_df = drop_low_quality(docs_df, model)
    retained_ids = to_multiset(filtered_df, "doc_id")
    assert retained_ids == to_multiset(
        evaluate_quality(docs_df, model).where("kept"), "doc_id"
    )
    assert {n for n in range(110) if (n,) in retained_ids} == set(range(100))
    corpora.assert_columns_preserved(filtered_df)


def test_model_weights_are_zero_without_trusted_documents(spark):
    docs_df = to_dataframe(spark, [(1, generate_text(1, 30)), (None, None)])
    assert not any(fit_quality_model(docs_df, docs_df.limit(0)).weights)
