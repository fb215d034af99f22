"""Parse and tokenize URLs, and match them against hand-written allowlists and blocklists.

The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
follows up to `?` or `#`. A null URL, or one without `://`, has an empty host, path and token list.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class ListedRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def extract_host(url: Column) -> Column:
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return distinct tokens prefixed with `host:`, `path:` or `query:`. Numbers become `0`."""

    def tokenize(prefix: str, group: int) -> Column:
        text = regexp_replace(lower(_extract_url_part(url, group)), "[0-9]+", "0")
        words = regexp_extract_all(text, lit(r"[\p{L}\p{M}]+|0"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def longest_matching_rule(
    host: Column, path: Column, rules: Iterable[ListedRule]
) -> Column:
    """Return `(rule, verdict)` for the longest matching rule, or null if none matches.

    Ties are broken by the longer host, then block over allow. The rules are inlined in the query
    plan, so this is intended for hundreds of rules, not millions.
    """
    case_expr = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    ranked = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    for rule in ranked:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        case_expr = case_expr.when(host_matches & path.startswith(rule.path), result)
    return case_expr
