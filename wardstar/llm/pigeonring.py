"""Link 64-bit fingerprints within a Hamming distance by the pigeonring principle (Qin, Xiao 2018).

The bits form a ring of `distance + 1` segments. If two fingerprints are within the distance, there
is a starting segment from which every chain of `n` consecutive segments differs in at most
`n * distance // segments` bits. The chain's prefix determines which fingerprints share a bucket,
its remaining segments prune candidate pairs, and only the remaining pairs get a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wardstar.llm.groups import long_array
from wardstar.llm.tasks import Batches, map_batches, run_starts
from wardstar.operators.joins import union_by_name
from wardstar.runtime.scratch import stage

BITS = 64
# Larger buckets are split into blocks of about this size; each pair of blocks forms one tile.
BLOCK_SIZE = 1024
# Buckets with more blocks than this are first subdivided using the next segment of the chain.
MAX_BLOCKS = 16


def _bitmask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


@dataclass(frozen=True)
class Ring:
    distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.distance < BITS:
            raise ValueError(f"the distance must be from 0 to {BITS - 1}")

    @property
    def segments(self) -> int:
        return self.distance + 1

    def bits(self, segment: int) -> list[int]:
        idx = segment % self.segments
        return list(
            range(idx * BITS // self.segments, (idx + 1) * BITS // self.segments)
        )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.distance // self.segments

    def chain_masks(self, length: int) -> np.ndarray:
        """Return the bitmask of the chain of `length` segments for each starting segment."""
        chains = (range(start, start + length) for start in range(self.segments))
        return np.array(
            [sum(_bitmask(self.bits(s)) for s in chain) for chain in chains], np.uint64
        )

    def bucket_masks(self, length: int) -> list[tuple[int, int]]:
        """Return the `(starting segment, mask)` tuples used to bucket fingerprints.

        A pair whose chain stays within budget for `length` segments matches on at least one mask.
        Each step adds a segment to the bits not yet known to match. At most `budget` of those
        differ, so one of their `budget + 1` parts must match too. Masks that refine the same mask
        of the shorter chain are contiguous, and ordered by that parent mask.
        """
        candidates = [(start, 0, []) for start in range(self.segments)]
        for step in range(length):
            num_parts = self.budget(step + 1) + 1
            extended = []
            for start, mask, unmasked_bits in candidates:
                bits = unmasked_bits + self.bits(start + step)
                for part in (bits[i::num_parts] for i in range(num_parts)):
                    extended.append(
                        (start, mask | _bitmask(part), sorted(set(bits) - set(part)))
                    )
            candidates = extended
        return [(start, mask) for start, mask, _ in candidates]

    def chain_length_for(self, num_fingerprints: int, bucket_size: int) -> int:
        """Return the shortest chain length that keeps buckets of unrelated fingerprints small."""
        for length in range(2, self.segments):
            min_mask_bits = min(
                mask.bit_count() for _, mask in self.bucket_masks(length)
            )
            if num_fingerprints >> min_mask_bits <= bucket_size:
                return length
        return self.segments


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge each `(a, b)` pair using vectorized union-find and return every node's root."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _link_tiles(ring: Ring, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Compare rows within each tile and return an edge from each non-root node to its root."""
    tile, start_segment, signed = (
        rows[name].to_numpy() for name in ("tile", "first", "fingerprint")
    )
    fingerprints = signed.view(np.uint64)
    values, node_ids = np.unique(signed, return_inverse=True)
    roots = np.arange(len(values))
    chains = [(ring.chain_masks(n), ring.budget(n)) for n in range(2, ring.segments)]
    starts = run_starts(tile)
    sizes = np.diff(starts, append=len(tile))
    remaining_in_tile = np.repeat(starts + sizes, sizes) - np.arange(len(tile)) - 1
    active = np.arange(len(tile))
    for offset in range(1, sizes.max()):
        left = active = active[remaining_in_tile[active] >= offset]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for masks, budget in chains:
            within_budget = (
                np.bitwise_count(diff_bits & masks[start_segment[left]]) <= budget
            )
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= ring.distance]
        roots = _union_roots(roots, node_ids[left], node_ids[left + offset])
    is_non_root = roots != np.arange(len(values))
    return pa.record_batch({"a": values[is_non_root], "b": values[roots[is_non_root]]})


def _link_partition(ring: Ring, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Process rows sorted by tile, buffering the last tile as it may continue in the next batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = run_starts(rows["tile"].to_numpy())[-1]
        if last_tile_start:
            yield _link_tiles(ring, rows.slice(0, last_tile_start))
        pending = [rows.slice(last_tile_start)]
    for rows in pending:
        yield _link_tiles(ring, rows)


def _assign_buckets(
    df: DataFrame, masks: list[tuple[int, int]], fanout: int
) -> DataFrame:
    """Explode each row into a bucket for each of the `fanout` masks that refine its `choice`."""
    start_segments, bitmasks = zip(*masks)
    first_choice = col("choice") * fanout
    refined_choice = explode(sequence(first_choice, first_choice + fanout - 1)).alias(
        "choice"
    )
    mask = get(long_array(np.array(bitmasks, np.uint64).view(np.int64)), "choice")
    return df.select("fingerprint", refined_choice).withColumns(
        {
            "first": get(long_array(start_segments), "choice").cast("byte"),
            "bucket": xxhash64("choice", mask.bitwiseAND(col("fingerprint"))),
        }
    )


def _buckets_with_block_counts(
    fingerprints: DataFrame, ring: Ring, block_size: int
) -> Iterator[DataFrame]:
    """Yield bucketed rows with a `blocks` count, extending the chain for oversized buckets."""
    pending = fingerprints.withColumn("choice", lit(0))
    num_choices = 1
    is_oversized = col("blocks") > MAX_BLOCKS
    for length in range(
        ring.chain_length_for(fingerprints.count(), block_size // 2), ring.segments + 1
    ):
        masks = ring.bucket_masks(length)
        bucketed = _assign_buckets(pending, masks, len(masks) // num_choices)
        sizes = bucketed.groupBy("bucket").agg(
            ceil(count("*") / block_size).alias("blocks")
        )
        large_buckets = stage(sizes.filter("blocks > 1"))
        with_counts = bucketed.join(large_buckets, "bucket", "left").fillna(
            {"blocks": 1}
        )
        if length == ring.segments or large_buckets.filter(is_oversized).isEmpty():
            yield with_counts
            return
        yield with_counts.filter(~is_oversized)
        pending = stage(
            with_counts.filter(is_oversized).select("fingerprint", "choice")
        )
        num_choices = len(masks)


def spanning_links(
    fingerprints: DataFrame, distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all pairs within `distance` bits.

    `fingerprints` must have unique, non-null `fingerprint` values and is scanned several times.
    Tasks emit spanning trees rather than all pairs, so a dense group's edge count is linear in its
    size. Buckets are never truncated: oversized ones are subdivided using a longer chain, and any
    that still exceed `block_size` are split into tiles that together cover every pair.
    """
    ring = Ring(distance)
    block_id = pmod(xxhash64("fingerprint"), "blocks")
    tile = xxhash64("bucket", least(block_id, "other"), greatest(block_id, "other"))
    tiles = (
        union_by_name(_buckets_with_block_counts(fingerprints, ring, block_size))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(tile.alias("tile"), "first", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
    )
    return map_batches(tiles, partial(_link_partition, ring), "a long, b long")
