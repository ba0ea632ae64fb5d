"""Classify URLs using a small set of host and path rules and a blocklist of any size.

The blocklist is canonicalized and summarized in a bounded-size blocked Bloom filter. Most pages
are ruled out by the filter during the scan and are never shuffled. The remaining candidates are
hash joined with the blocklist to eliminate false positives. Everything runs in the JVM.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.llm.bloom import MAX_FILTER_BYTES, build_filter, bloom_filtered_join
from couchvote.llm.texts import let
from couchvote.runtime import is_broadcastable, materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str


def _extract_host(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _extract_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or to null if it has no host.

    Strips the scheme, credentials, ``www.``, a trailing dot or default port on the host, trailing
    slashes, tracking parameters and the fragment. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(_extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.rtrim(_extract_path(url), F.lit("/"))
    params = F.split(F.regexp_extract(url, _URL_PATTERN, 3), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = let(
        F.array_join(F.sort_array(non_tracking_params), "&"),
        lambda text: F.when(text != "", text),
    )
    return let(
        host,
        lambda host: F.when(host != "", F.concat_ws("?", F.concat(host, path), query)),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching a row's ``host`` and ``path``."""

    def precedence(rule: UrlRule) -> tuple:
        return -len(rule.host + rule.path), rule.verdict != BLOCK, rule

    def match_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        name_and_verdict = F.lit([rule.host + rule.path, rule.verdict])
        return F.when(
            host_matches & F.col("path").startswith(rule.path), name_and_verdict
        )

    no_match = F.lit(None).cast("array<string>")
    return F.coalesce(*map(match_rule, sorted(rules, key=precedence)), no_match)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``listed``, ``host``, ``path``, ``rule`` and ``verdict`` based on each row's ``url``.

    The longest matching rule applies, with ties going to block rules. If no rule matches, a page
    is blocked when it is ``listed``: its canonical URL matches that of a ``url`` in ``blocklist``.
    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Such URLs are
    ignored in the blocklist, as are duplicates. Duplicate pages are preserved. Either input may
    be empty, and existing columns with the output names are replaced. The Bloom filter size
    affects only how many rows are joined, never a verdict.
    """
    url = F.col("url").cast("string")
    canonical_df = blocklist.select(
        F.explode(F.array(canonical_url(url))).alias("canonical")
    )
    blocked_urls = materialize(canonical_df.dropna().distinct()).withColumn(
        "listed", F.lit(True)
    )
    bloom_filter = build_filter(
        blocked_urls, F.xxhash64("canonical"), max_bytes=max_filter_bytes
    )
    if not is_broadcastable(blocked_urls):
        blocked_urls = blocked_urls.hint("shuffle_hash")
    joined_df = bloom_filtered_join(
        pages, canonical_url(url), blocked_urls, "left", bloom_filter
    ).withColumns(
        {
            "listed": F.col("listed").isNotNull(),
            "host": _extract_host(url),
            "path": _extract_path(url),
        }
    )
    rule = _longest_matching_rule(rules)
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return joined_df.withColumns(
        {"rule": rule[0], "verdict": F.coalesce(rule[1], blocklist_verdict)}
    )
