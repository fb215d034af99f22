"""Test SimHash fingerprints, the pigeonring filter and connected components against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import row_multiset, settings
from wardstar.llm.components import connected_components
from wardstar.llm.pigeonring import Ring, spanning_links
from wardstar.llm.queries import near_duplicates
from wardstar.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_all_pairs_comparison(spark, data_dir, tmp_path):
    rows = EDGE_CASE_ROWS + [
        (doc_id + 100, text) for doc_id, text in read_stored_rows(data_dir / "sf0.001")
    ]
    rows += [
        (1000 + n, f"{generate_text(7, 600)} {generate_text(n, n % 9)}")
        for n in range(40)
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = reference_components(
        distinct_fingerprints, close_pairs(distinct_fingerprints, 4)
    )
    assert max(map(len, components.values())) > 10

    def min_doc_id(fingerprint):
        return min(
            (
                i
                for i, v in fingerprints
                if v in components[fingerprint] and i is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", min_doc_id(value)) for doc_id, value in fingerprints
    ]
    assert row_multiset(
        near_duplicates(spark, write_corpus(tmp_path, rows))
    ) == row_multiset(expected)


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_pigeonring_filter_has_no_false_negatives_at_distance_four(length):
    ring = Ring(4)
    bit_positions = np.array(list(combinations(range(64), 4)), np.uint64)
    diff_masks = (np.uint64(1) << bit_positions).sum(axis=1)
    within_budget = np.ones((ring.segments, len(diff_masks)), bool)
    for n in range(1, ring.segments + 1):
        within_budget &= np.bitwise_count(
            diff_masks & ring.chain_masks(n)[:, None]
        ) <= ring.budget(n)
    is_candidate = np.zeros(len(diff_masks), bool)
    for start_segment, mask in ring.bucket_masks(length):
        is_candidate |= within_budget[start_segment] & (
            diff_masks & np.uint64(mask) == 0
        )
    assert is_candidate.all()


def test_chain_length_grows_with_fingerprint_count():
    assert [Ring(4).chain_length_for(10**n, 512) for n in (1, 8, 9, 11, 15)] == [
        2,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 1024), (4, 6), (4, 1), (0, 6), (7, 6)]
)
def test_spanning_links_preserve_components_with_fewer_edges(
    spark, distance, block_size
):
    rng, fingerprints = random.Random(distance), set()
    for cluster_center in (rng.getrandbits(64) for _ in range(3)):
        for _ in range(150):
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(9)))
            fingerprints.add((cluster_center ^ flip_mask) - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1500}):
        edges = (
            spanning_links(fingerprints_df, distance, block_size).distinct().collect()
        )
    pairs = close_pairs(fingerprints, distance)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    # A spanning tree cannot reduce the edge count in tiles of only one or two rows.
    assert block_size == 1 or len(edges) <= len(pairs) / 2


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(-50, 70), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(400, 600)),
        (900, 900),
        (None, 7),
    ]
    actual_df = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    expected = [(n, -50) for n in range(-49, 70)] + [(n, 400) for n in range(401, 600)]
    assert row_multiset(actual_df) == row_multiset(expected)


def test_dedup_keeps_smallest_id_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (3, text),
        *[(2, f"{text} end")] * 2,
        (4, generate_text(2, 300)),
        (5, ""),
        (6, None),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(
        [rows[1], rows[3], rows[4]]
    )


def test_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0
