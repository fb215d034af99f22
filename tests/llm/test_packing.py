"""Test the packing planner against exhaustive search and verify that packing is lossless."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_stored_rows, unpack_ids
from wardstar.llm.cutting_stock import plan_patterns, solve_pricing_problem
from wardstar.llm.packing import assemble_sequences, pack_documents
from wardstar.llm.queries import END_ID, packed_pieces


def count_planned_sequences(histogram, capacity, **options):
    """Return the plan's sequence count, asserting it fits and places every piece exactly once."""
    plan = plan_patterns(histogram, capacity, **options)
    placed_counts = Counter()
    for pieces, copies in plan:
        assert (
            copies > 0
            and 0 < sum(length * n for length, n in pieces.items()) <= capacity
        )
        placed_counts.update({length: n * copies for length, n in pieces.items()})
    assert placed_counts == Counter(histogram)
    return sum(pattern.copies for pattern in plan)


def all_patterns(sizes, capacity):
    counts = product(*(range(capacity // size + 1) for size in sizes))
    return [np.array(c) for c in counts if 0 < np.dot(c, sizes) <= capacity]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 61), st.sampled_from([0, 1, 2, 7, 1000, 10**10]), max_size=25
    ),
    st.sampled_from([1, 8, 512]),
)
def test_plan_places_all_pieces_within_capacity(histogram, size_classes):
    count_planned_sequences(histogram, 61, size_classes=size_classes)


@pytest.mark.parametrize("seed", range(8))
def test_pricing_and_plans_against_exhaustive_search(seed):
    rng = random.Random(seed)
    sizes = sorted(rng.sample(range(4, 25), 4))
    demand = [rng.randrange(1, 7) for _ in range(4)]
    patterns = all_patterns(sizes, 30)
    prices = np.array([rng.uniform(-0.1, 1) for _ in sizes])
    optimal_values = [max(p @ prices for p in patterns if p[i]) for i in range(4)]
    assert solve_pricing_problem(np.array(sizes), prices, 30) @ prices == pytest.approx(
        optimal_values
    )

    @cache
    def min_sequences(remaining):
        residual_demands = (
            tuple(remaining - p) for p in patterns if (p <= remaining).all()
        )
        return 1 + min(map(min_sequences, residual_demands)) if any(remaining) else 0

    assert (
        count_planned_sequences(dict(zip(sizes, demand)), 30)
        <= min_sequences(tuple(demand)) + 1
    )


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing needs 11,000 sequences here. The patterns 51 + 26 + 23 and
    # 27 + 27 + 23 + 23 need only 9,000.
    assert (
        count_planned_sequences({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100) <= 9001
    )


def validated_sequence_lengths(pieces, capacity):
    """Return each sequence's token count, asserting its pieces are contiguous and fit `capacity`."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def split_documents(rows, library_ids, capacity):
    for doc_id, ids in ((doc_id, library_ids(text)) for doc_id, text in rows):
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity]


def test_packing_round_trips_edge_cases_and_skewed_lengths(
    spark, word_tokenizer, library_ids
):
    rows = EDGE_CASE_ROWS + [(n, "the same few words") for n in range(100, 900)]
    packed_df = pack_documents(documents(spark, rows), word_tokenizer, END_ID, 100)
    pieces = packed_df.collect()
    validated_sequence_lengths(pieces, 100)
    actual = Counter(
        (p.doc_id, p.start, p.doc_tokens, unpack_ids(p.ids)) for p in pieces
    )
    assert actual == Counter(split_documents(rows, library_ids, 100))
    sequence_rows = assemble_sequences(packed_df, 7, 100).collect()
    sequences = {row.sequence_id: unpack_ids(row.ids) for row in sequence_rows}
    assert all(
        sequences[p.sequence_id][p.offset :][: p.length] == unpack_ids(p.ids)
        for p in pieces
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 0, 3, b"\1\0\0\0" * 3), (1, 0, 4, b"\2\0\0\0" * 4)]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    actual = {
        unpack_ids(row.ids) for row in assemble_sequences(pieces_df, 300, 6).collect()
    }
    assert actual == {(1, 1, 1, 300, 300, 300), (2, 2, 2, 2)}


def test_shared_corpus_packs_with_under_one_percent_padding(
    spark, data_dir, library_ids
):
    pieces = packed_pieces(spark, str(data_dir / "sf0.01")).collect()
    assert np.mean(validated_sequence_lengths(pieces, 2048)) > 0.99 * 2048
    expected = split_documents(read_stored_rows(data_dir / "sf0.01"), library_ids, 2048)
    checksums = Counter(
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in expected
    )
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces)
        == checksums
    )


def test_empty_input(no_docs, word_tokenizer):
    assert (
        assemble_sequences(pack_documents(no_docs, word_tokenizer, END_ID), 0).count()
        == 0
    )
