"""Allow or block URLs by longest matching rule, using a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_extract,
    startswith,
    struct,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"
# Maximum size of the rules to broadcast as a trie. The trie uses about 50 times as much memory.
MAX_TRIE_BYTES = 4 << 20

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Field order sets match precedence: longest rule, then block over allow, then last in sort order.
_MATCH_TYPE = "struct<length: int, blocks: boolean, rule: string>"
# Sentinel trie keys that cannot collide with a host label or path segment.
_PATHS, _RULES = 0, 1


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule wins, and block rules win
    ties. Unmatched URLs get the ``default`` verdict. Hosts are compared in ASCII lowercase and
    include any port. Falls back to a join if the rules are too large to broadcast.

    A URL that is null or has no ``://`` gets an empty host and path. A null rule path is treated
    as empty, any verdict other than ``allow`` blocks, and rules without a host are ignored. URLs
    may have any length and ids may be null or duplicated. Empty input produces empty output, and
    extra columns are ignored.
    """
    url = coalesce(col("url"), lit(""))
    addresses = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    rules = rules.filter(col("host") != "").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        (~col("verdict").eqNullSafe(ALLOW)).alias("blocks"),
    )
    n_bytes = rules.agg(F.sum(octet_length(concat("host", "path")))).first()[0] or 0
    matched = (_match_by_trie if n_bytes <= max_trie_bytes else _match_by_join)(
        addresses, rules
    )
    blocked = col("match.blocks")
    verdict = (
        when(blocked, BLOCK).when(~blocked, ALLOW).otherwise(default).alias("verdict")
    )
    return matched.select("page_id", "host", "path", "match.rule", verdict)


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _build_trie(rules: Iterable[tuple[str, str, bool]]) -> dict:
    """Build a trie keyed by reversed host labels, full path segments, then a segment prefix."""
    trie: dict = {}
    for host, path, blocks in rules:
        *segments, prefix = path.split("/")
        node = trie
        for key in (*reversed(host.split(".")), _PATHS, *segments, _RULES, len(prefix)):
            node = node.setdefault(key, {})
        node[prefix] = max(
            node.get(prefix, ()), (len(host + path), blocks, host + path)
        )
    return trie


def _iter_matching_rules(
    trie: dict, host: str, path: str
) -> Iterator[tuple[int, bool, str]]:
    host_node, segments = trie, path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(_PATHS)
        for segment in segments:
            if path_node is None:
                break
            for length, rules_by_prefix in path_node.get(_RULES, {}).items():
                if match := rules_by_prefix.get(segment[:length]):
                    yield match
            path_node = path_node.get(segment)


def _match_by_trie(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    trie = addresses.sparkSession.sparkContext.broadcast(_build_trie(rules.collect()))
    match_type = pa.struct(
        {"length": pa.int32(), "blocks": pa.bool_(), "rule": pa.string()}
    )

    @arrow_udf(_MATCH_TYPE)
    def find_best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        best_matches = [
            max(_iter_matching_rules(trie.value, *url), default=None) for url in urls
        ]
        return pa.array(best_matches, match_type)

    return addresses.withColumn("match", find_best_match("host", "path"))


def _match_by_join(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to rules on host suffix and path prefix, up to the maximum rule depth."""
    n_labels = "size(split(host, '[.]'))"
    n_segments = "size(split(path, '/'))"
    depths = rules.selectExpr(f"max({n_labels})", f"max({n_segments})").first()
    suffixes = f"sequence(1, least({n_labels}, {depths[0]})), n -> substring_index(host, '.', -n)"
    prefixes = f"sequence(0, least({n_segments}, {depths[1]})), n -> substring_index(path, '/', n)"
    candidates = (
        addresses.select("host", "path")
        .distinct()
        .selectExpr("*", f"explode(transform({suffixes})) AS domain")
        .selectExpr("*", f"explode(array_distinct(transform({prefixes}))) AS folder")
    )
    rule = concat("host", "path")
    keyed_rules = rules.select(
        col("host").alias("domain"),
        regexp_extract("path", "(?s)^(.*)/", 1).alias("folder"),
        col("path").alias("start"),
        struct(F.length(rule).alias("length"), "blocks", rule.alias("rule")).alias(
            "match"
        ),
    )
    matches = candidates.join(keyed_rules, ["domain", "folder"]).filter(
        startswith("path", "start")
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("match").alias("match"))
    return addresses.join(best_matches, ["host", "path"], "left")
