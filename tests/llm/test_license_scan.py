"""Tests for license notice detection."""

from collections import Counter

import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    to_dataframe,
    to_arrow_table,
    to_multiset,
    make_edge_case_documents,
    generate_text,
    write_tables,
)
from tillroll.llm import queries
from tillroll.llm.license_scan import scan_licenses
from tillroll.llm.license_templates import TEMPLATES, LicenseTemplate


def test_finds_all_license_name_occurrences(spark, small_dir, tmp_path):
    texts = [
        "MIT-License mit\nlicense, (Apache_LICENSE) general public license",
        "license mit licenses émit license mit licenseé general license public license MİT license",
        f"{generate_text(1, 30_000)} Apache License",
        "mit license " * 5000,
    ]
    docs = [
        *enumerate(texts),
        *make_edge_case_documents(),
        *corpora.read_documents(small_dir),
    ]
    rows = queries.license_scan(
        spark, write_tables(tmp_path, documents=to_arrow_table(docs))
    ).collect()
    expected = Counter(
        (doc_id, *brute_force.find_license_names(text)) for doc_id, text in docs
    )
    assert Counter(row[:6] for row in rows) == expected
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_each_template_matches_its_own_text(spark):
    docs = [
        (n, f"{generate_text(n, 30)} {template.text} {generate_text(n, 9)}")
        for n, template in enumerate(TEMPLATES)
    ]
    matches_df = scan_licenses(to_dataframe(spark, docs)).selectExpr(
        "doc_id", "inline(matches)"
    )
    expected = {(n, template.name, 1.0) for n, template in enumerate(TEMPLATES)}
    assert expected <= set(to_multiset(matches_df, "doc_id", "template", "score"))


def test_fuzzy_match_requires_exact_key_phrases_in_position(spark):
    template = LicenseTemplate(
        "sharing", "share", "you [may freely share] this work if you [give credit]"
    )
    texts = [
        "You may freely share this whole fine work when you give credit.",
        "You may freely share this work if you give no credit.",
        f"You may freely share this work if you {generate_text(1, 20)} give credit.",
        "Give credit. You may freely share this work if you",
    ]
    scanned_df = scan_licenses(to_dataframe(spark, list(enumerate(texts))), [template])
    (match,) = scanned_df.selectExpr("doc_id", "inline(matches)").collect()
    assert (match.doc_id, match.start, match.end) == (0, 1, 12)
    assert 0.6 < match.score < 1


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(
            to_dataframe(spark, []), [LicenseTemplate("loose", "loose", "any words")]
        )
