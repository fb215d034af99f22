"""Check winnowing against a naive reference implementation and verify its detection guarantee."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import row_multiset
from wardstar.llm.winnowing import (
    format_fingerprint,
    build_fingerprint_index,
    jaccard_similarity,
    winnow,
)


def reference_winnow(text, k=5, window=8):
    """Hash each k-gram from scratch and select the rightmost minimum in each window."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    hashes = []
    for start in range(max(len(words) - k + 1, bool(words))):
        value = 0
        for offset, word in enumerate(words[start : start + k]):
            shifted = xxh64_intdigest(word.encode(), 42) << k - 1 - offset
            value ^= shifted % 2**64 | shifted >> 64
        hashes.append((value + 2**63) % 2**64 - 2**63)
    starts = range(max(len(hashes) - window + 1, bool(hashes)))
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    selected = {
        min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows
    }
    return [(pos, hashes[pos]) for pos in sorted(selected)]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (2, 20)])
def test_fingerprints_match_reference_including_ties(spark, k, window):
    rows = EDGE_CASE_ROWS + [
        (100 + n, generate_text(n, n, vocabulary=2)) for n in range(60)
    ]
    expected = [
        (i, *entry) for i, text in rows for entry in reference_winnow(text, k, window)
    ]
    assert row_multiset(
        build_fingerprint_index(documents(spark, rows), k, window)
    ) == row_multiset(expected)


def test_ties_select_rightmost_hash(spark):
    index_df = build_fingerprint_index(
        documents(spark, [(1, "same " * 7)]), k=2, window=4
    )
    assert [row.position for row in index_df.collect()] == [3, 4, 5]


def test_shared_twelve_word_passage_is_always_detected_at_correct_position(spark):
    rows = []
    for n in range(50):
        passage = generate_text(n, 12)
        rows.append(
            (n, f"{generate_text(n + 100, 30)} {passage} {generate_text(n + 200, 30)}")
        )
        rows.append((n + 50, f"{generate_text(n + 300, n)} {passage}"))
    index = set(map(tuple, build_fingerprint_index(documents(spark, rows)).collect()))
    matched = {
        i
        for i, pos, value in index
        if i < 50 and (i + 50, pos - 30 + i, value) in index
    }
    assert matched == set(range(50))


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    text = generate_text(1, 2000)
    half_overlap = f"{generate_text(1, 1000)} {generate_text(2, 1000)}"
    pairs = [
        (text, text.upper()),
        (text, half_overlap),
        (text, generate_text(3, 99)),
        (None, " "),
        (text, ""),
    ]
    left = winnow(col("a"))
    right = winnow(col("b"))
    df = spark.createDataFrame(pairs, "a string, b string")
    actual = df.select(
        jaccard_similarity(left, right),
        format_fingerprint(left) == format_fingerprint(right),
    ).collect()
    assert [row[0] for row in actual] == pytest.approx([1, 1 / 3, 0, 1, 0], abs=0.05)
    assert [row[1] for row in actual] == [True, False, False, True, False]


def test_plan_has_no_python_udfs_or_shuffles(spark, data_dir, no_docs, capsys):
    build_fingerprint_index(
        spark.read.parquet(str(data_dir / "sf0.001/documents.parquet"))
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    assert build_fingerprint_index(no_docs).count() == 0
