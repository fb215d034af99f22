"""Detect credentials, using owner counts to distinguish leaks from copied examples.

Regex patterns extract candidates. Their values are hashed in the task that finds them and counted
across the corpus by distinct repository and owner. Each candidate is then assigned one verdict:

- `copied`: shared by enough owners and repositories to be an example rather than a secret.
- `placeholder`: not widely shared, but has low entropy or contains a placeholder keyword.
- `live`: not widely shared, and looks like a real credential.

Every row produces a result, including rows with null or duplicate ids. Null or empty text has no
candidates. Null owners and repositories are not counted, so they never contribute to `copied`.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from wardstar.llm.corpus import (
    wrap_documents,
    document_id,
    document_key,
    sanitized_text,
)
from wardstar.llm.groups import with_group_totals
from wardstar.llm.tasks import ship_library
from wardstar.runtime.scratch import stage

COPIED_OWNER_THRESHOLD = 5
COPIED_REPOSITORY_THRESHOLD = 10
REDACTION = "[REDACTED]"
# Minimum entropy (bits per character) for a live value, and for a match with no other context.
LIVE_ENTROPY_THRESHOLD = 2.0
HIGH_ENTROPY_THRESHOLD = 4.0


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule. The full match is the span; the `value` group captures the credential."""

    name: str
    pattern: str
    min_length: int
    is_base: bool = False


# Base matches are always reported. Others must be live and not overlap an earlier pattern's match.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        12,
        is_base=True,
    ),
    SecretPattern("access", r"(?P<value>AKIA[A-Z0-9]+)", 18, is_base=True),
    SecretPattern("hex", r"(?P<value>[0-9a-f]{16,})", 16, is_base=True),
    SecretPattern(
        "pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\r\n]+)", 40
    ),
    SecretPattern("url", r"://[^\s/:@]+:(?P<value>[^\s/@]+)@", 6),
    SecretPattern(
        "vendor",
        r"\b(?P<value>(?:gh[opsu]_|glpat-|xox[abp]-|[rs]k_live_|AIza)[\w-]+)",
        20,
    ),
    SecretPattern("jwt", r"\b(?P<value>eyJ[\w.-]+)", 40),
    SecretPattern("opaque", r"(?P<value>[A-Za-z0-9+/]{24,}=*)", 24),
)

# Keywords that mark a value as a placeholder in documentation.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|change_?me|placeholder|your[_-]|x{6}", re.IGNORECASE
)
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "rank": pa.int32(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "value_end": pa.int64(),
            "kind": pa.string(),
            "is_base": pa.bool_(),
            "looks_live": pa.bool_(),
            "value_sha256": pa.string(),
        }
    )
)


def _entropy(value: str) -> float:
    return -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )


def _is_high_entropy(value: str) -> bool:
    """Return whether a string, without any context, looks too random to be a word or a path."""
    has_all_classes = all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return (
        has_all_classes
        and value.count("/") * 12 <= len(value)
        and _entropy(value) >= HIGH_ENTROPY_THRESHOLD
    )


def _find_candidates(text: str, ranks: list[int]) -> Iterator[dict]:
    matched_mask = bytearray(len(text))
    for rank in ranks:
        rule = SECRET_PATTERNS[rank]
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span()
            is_suppressed = not rule.is_base and 1 in matched_mask[start:end]
            if is_suppressed or len(match["value"]) < rule.min_length:
                continue
            # Strip trailing periods so sentence punctuation does not change the value's hash.
            value = match["value"].rstrip(".")
            if rule.name == "opaque" and not _is_high_entropy(value):
                continue
            matched_mask[start:end] = b"\1" * (end - start)
            yield {
                "start": start,
                "rank": rank,
                "end": end,
                "value_start": match.start("value"),
                "value_end": match.start("value") + len(value),
                "kind": rule.name,
                "is_base": rule.is_base,
                "looks_live": _entropy(value) >= LIVE_ENTROPY_THRESHOLD
                and not _PLACEHOLDER_PATTERN.search(value),
                "value_sha256": hashlib.sha256(value.encode()).hexdigest(),
            }


def _scan(texts: pa.Array) -> pa.Array:
    """Prefilter with Arrow's regex engine, then extract candidates from the few hits in Python."""
    ranks_by_row = [[] for _ in range(len(texts))]
    for rank, rule in enumerate(SECRET_PATTERNS):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            ranks_by_row[row].append(rank)
    candidates = [
        list(_find_candidates(texts[i].as_py(), ranks)) if ranks else []
        for i, ranks in enumerate(ranks_by_row)
    ]
    return pa.array(candidates, _CANDIDATES_TYPE)


@dataclass(frozen=True)
class Ownership:
    """Owner and repository columns, with their distinct-count thresholds for a `copied` verdict."""

    owner: str | Column = "source"
    repository: str | Column = "doc_id"
    copied_owners: int = COPIED_OWNER_THRESHOLD
    copied_repositories: int = COPIED_REPOSITORY_THRESHOLD


def _scan_candidates(docs: DataFrame, ownership: Ownership) -> DataFrame:
    ship_library(docs.sparkSession)
    candidates = arrow_udf(_scan, from_arrow_type(_CANDIDATES_TYPE))(sanitized_text())
    scanned = docs.select(
        document_id(), document_key(), ownership.owner, ownership.repository, candidates
    )
    return stage(
        scanned.toDF("doc_id", "identity", "owner", "repository", "candidates")
    )


def _build_findings(scanned: DataFrame, ownership: Ownership) -> DataFrame:
    """Return `identity` and `findings` for each document with at least one finding."""
    # Use a composite key because repository names are not unique across owners.
    repository_key = when(col("repository").isNotNull(), struct("owner", "repository"))
    with_counts = with_group_totals(
        scanned.select("identity", "owner", "repository", inline("candidates")),
        "value_sha256",
        "identity",
        owners=count_distinct("owner"),
        repositories=count_distinct(repository_key),
    )
    has_many_owners = col("owners") >= ownership.copied_owners
    is_copied = has_many_owners & (col("repositories") >= ownership.copied_repositories)
    verdict = (
        when(is_copied, "copied")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    reported = with_counts.withColumn("verdict", verdict).where(
        "is_base OR verdict = 'live'"
    )
    finding = struct(
        *_CANDIDATES_TYPE.value_type.names, "owners", "repositories", "verdict"
    )
    return reported.groupBy("identity").agg(
        sort_array(collect_set(finding)).alias("findings")
    )


def scan_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Return `doc_id` and a possibly empty `findings` array for each document.

    Findings are sorted by start offset, then by `SECRET_PATTERNS` order. Each contains the match
    and value spans in code points (end-exclusive), the kind, the value's hash, the number of
    owners and repositories sharing that value, and the verdict.
    """
    scanned = _scan_candidates(docs, ownership)
    joined = scanned.join(_build_findings(scanned, ownership), "identity", "left")
    return joined.select("doc_id", coalesce("findings", array()).alias("findings"))


def _redact_text(text: str, findings: list[dict]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding["value_start"], finding["value_end"]) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], REDACTION]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _redact_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), findings.to_pylist())
    return pa.array(
        [text and _redact_text(text, matches) for text, matches in rows], pa.string()
    )


def redact_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Replace live secrets with `REDACTION` and update `n_chars`, preserving all rows and columns.

    Overlapping values are merged into one redaction. Rows without live secrets are unchanged, and
    null text stays null.
    """
    live_findings = F.filter(
        "findings", lambda finding: finding["verdict"] == "live"
    ).alias("live")
    leaks = _build_findings(_scan_candidates(docs, ownership), ownership).select(
        "identity", live_findings
    )
    joined = wrap_documents(docs).join(
        leaks.where(size("live") > 0), "identity", "left"
    )
    # Only send text that needs redaction to the Python UDF.
    text_to_redact = when(col("live").isNotNull(), make_valid_utf8("row.text"))
    redacted = joined.select(
        "row", arrow_udf(_redact_batch, "string")(text_to_redact, "live").alias("clean")
    )
    row = col("row").withField("text", coalesce("clean", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("clean").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return redacted.select(row.alias("row")).select("row.*")
