"""Tests for URL filtering by longest matching rule. All URLs are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import to_multiset, write_tables
from tillroll.llm import queries
from tillroll.llm.url_filter import MAX_TRIE_BYTES, apply_url_rules

LONG_PATH = "/es/" + "a/" * 50_000
EXPECTED_VERDICTS = {
    "https://A.Example.ORG/es/1?x#y": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/123.html": (
        "example.org",
        "/en/123.html",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://example.org/es": ("example.org", "/es", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "x://É.COM/de/\n://b.com/fr/": ("É.com", "/de/\n://b.com/fr/", "com/de/", "block"),
    "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
    f"http://example.org{LONG_PATH}": (
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_expected_verdicts_with_null_and_duplicate_ids(spark, tmp_path):
    urls = list(EXPECTED_VERDICTS) * 3
    ids = [1] * (2 * len(EXPECTED_VERDICTS)) + [None] * len(EXPECTED_VERDICTS)
    pages = pa.table(
        {"page_id": ids, "url": urls, "host": ids, "match": ids, "rule": ids}
    )
    result_df = queries.url_filter(spark, write_tables(tmp_path, pages=pages))
    assert to_multiset(result_df) == Counter(
        (page_id, *EXPECTED_VERDICTS[url]) for page_id, url in zip(ids, urls)
    )


@pytest.mark.parametrize("max_trie_bytes", [MAX_TRIE_BYTES, 0], ids=["trie", "join"])
def test_trie_and_join_strategies_match_brute_force(spark, max_trie_bytes):
    rng = random.Random(0)

    def generate_host_and_path(depth):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, depth)))
        path = "/" + "".join(rng.choices("/xy", k=rng.randrange(2 * depth)))
        return host, path * (rng.random() < 0.95)

    def compute_expected_row(host, path):
        matching_rules = (
            (len(domain + path_prefix), verdict != "allow", domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        )
        _, is_blocked, rule = max(matching_rules, default=(0, True, None))
        return host, path, rule, "block" if is_blocked else "allow"

    rules = [
        (*generate_host_and_path(2), rng.choice(["allow", "block", None]))
        for _ in range(60)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(1500)]
    result_df = apply_url_rules(
        spark.createDataFrame(
            [(0, f"p://{host}{path}") for host, path in url_parts], ["page_id", "url"]
        ),
        spark.createDataFrame(
            [*rules, (None, "/", "allow")], ["host", "path", "verdict"]
        ),
        "block",
        max_trie_bytes,
    )
    assert to_multiset(result_df.drop("page_id")) == Counter(
        compute_expected_row(*parts) for parts in url_parts
    )
