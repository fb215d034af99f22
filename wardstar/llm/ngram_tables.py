"""Count n-grams with Spark and write the counts as arrays sorted by hash.

Each table is range-partitioned into shards on its 64-bit keys. Keys hash the whole n-gram, and each
task pre-aggregates its counts before the shuffle, so frequent words or passages do not cause skew.
One shuffle per order is enough: the tasks that write the n-grams of one order also emit partial
counts for their contexts and for the next lower order. No pruning is applied.

With many thousands of shards, a task would send only a few n-grams to each. In that case counts are
first shuffled and re-aggregated over coarser key ranges, which keeps blocks large at any scale.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id
from xxhash import xxh3_64_intdigest

from wardstar.llm.array_files import write_arrays
from wardstar.llm.groups import shuffle_partitions
from wardstar.llm.tasks import Batches, rebatch_by_text_size, map_batches, run_starts

# Bytes of input text per counting batch and per shard.
CHUNK_BYTES = 12 * 2**20
# Approximate maximum number of blocks that a task splits its counts into.
MAX_FAN_OUT = 4096

# Row types passed between stages. `STORED` rows hold metadata for files already written.
GRAMS = "grams"
CONTEXTS = "contexts"
STORED = "stored"

_BEGIN, _END = 0, 1
_BLOCK_SCHEMA = (
    "kind string, order int, shard int, width int, size long, content binary"
)
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"kind": pa.string()}
    | dict.fromkeys(("order", "shard", "width"), pa.int32())
    | {"size": pa.int64(), "content": pa.binary()}
)


def token_windows(
    texts: list[bytes], order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram ending at each token, as `order` hash arrays, and per-text token counts.

    Texts are lowercased (A-Z only), split on ASCII whitespace and terminated with an end token.
    Each text is left-padded with `order - 1` begin markers.
    """
    begin = np.full(order - 1, _BEGIN, np.uint64)
    end = np.full(1, _END, np.uint64)
    words = [
        np.fromiter(map(xxh3_64_intdigest, t.lower().split()), np.uint64) for t in texts
    ]
    stream = np.concatenate([part for hashes in words for part in (begin, hashes, end)])
    sizes = np.array([len(hashes) + 1 for hashes in words])
    starts = np.arange(sizes.sum()) + np.repeat(
        np.arange(len(texts)) * (order - 1), sizes
    )
    return [stream[starts + offset] for offset in range(order)], sizes


def hash_ngrams(words: Sequence[np.ndarray]) -> np.ndarray:
    """Combine each n-gram's word hashes into one well-mixed 64-bit key."""
    keys = np.full(len(words[0]), 0x9E3779B97F4A7C15, np.uint64)
    for word in words:
        keys += word
        keys ^= keys >> 32
        keys *= 0xD6E8FEB86659FD93
    return keys


def shard_slices(sorted_keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    shard_ids = (sorted_keys >> 32) * shards >> 32
    starts = run_starts(shard_ids).tolist()
    for start, end in zip(starts, [*starts[1:], len(shard_ids)]):
        yield int(shard_ids[start]), slice(start, end)


@dataclass(frozen=True)
class _NgramCounts:
    """Distinct n-grams sorted by key, with their summed values."""

    keys: np.ndarray
    words: list[np.ndarray]
    values: list[np.ndarray]

    @classmethod
    def of(
        cls, words: Sequence[np.ndarray], values: Sequence[np.ndarray]
    ) -> _NgramCounts:
        keys = hash_ngrams(words)
        sort_idx = np.argsort(keys)
        starts = run_starts(keys[sort_idx])
        unique_idx = sort_idx[starts]
        sums = [
            np.add.reduceat(value[sort_idx], starts, dtype=np.uint64)
            for value in values
        ]
        return cls(keys[unique_idx], [word[unique_idx] for word in words], sums)

    def blocks(self, kind: str, order: int, shards: int) -> pa.RecordBatch:
        """Serialize one compressed matrix per shard, sorted by first word to aid compression."""
        rows, codec = [], pa.Codec("zstd")
        for shard, key_slice in shard_slices(self.keys, shards):
            sort_idx = np.argsort(self.words[0][key_slice])
            matrix = np.stack(
                [col[key_slice][sort_idx] for col in (*self.words, *self.values)]
            )
            content = codec.compress(matrix.tobytes(), asbytes=True)
            rows.append((kind, order, shard, len(matrix), matrix.nbytes, content))
        return pa.record_batch(list(zip(*rows)), _BLOCK_ARROW_SCHEMA)


def _count_partition_ngrams(
    order: int, shards: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, CHUNK_BYTES):
        words, _ = token_windows(batch["text"].to_pylist(), order)
        yield _NgramCounts.of(words, [np.ones(len(words[0]), bool)]).blocks(
            GRAMS, order, shards
        )


def _merge_blocks(blocks: pa.Table) -> _NgramCounts:
    kind, order, width = (
        blocks[name][0].as_py() for name in ("kind", "order", "width")
    )
    n_words = order if kind == GRAMS else order - 1
    payloads = zip(blocks["content"], blocks["size"].to_pylist())
    buffers = (
        pa.decompress(content.as_buffer(), size, "zstd") for content, size in payloads
    )
    matrix = np.hstack(
        [np.frombuffer(buffer, np.uint64).reshape(width, -1) for buffer in buffers]
    )
    return _NgramCounts.of(matrix[:n_words], matrix[n_words:])


def _merge_and_repartition(
    blocks: DataFrame, ranges: int, next_ranges: int, shards: int
) -> DataFrame:
    """Merge each key range in shard-sized salted groups and split into `next_ranges` ranges."""

    def merge_and_split(group: pa.Table) -> pa.Table:
        kind, order = (group[name][0].as_py() for name in ("kind", "order"))
        if kind == STORED:
            return group.drop_columns("cell")
        return pa.Table.from_batches(
            [_merge_blocks(group).blocks(kind, order, next_ranges)]
        )

    num_salts = -(-shards // ranges)
    salted = blocks.withColumn(
        "cell", F.col("shard") * num_salts + spark_partition_id() % num_salts
    )
    grouped = salted.repartitionById(ranges * num_salts, "cell").groupBy(
        "kind", "order", "cell"
    )
    return grouped.applyInArrow(merge_and_split, _BLOCK_SCHEMA)


def _range_counts(shards: int) -> list[int]:
    """Return the number of key ranges at each aggregation level, ending with `shards`."""
    num_levels = max(1, math.ceil(math.log(shards, MAX_FAN_OUT)))
    return [round(shards ** (level / num_levels)) for level in range(1, num_levels + 1)]


def _write_shard(folder: str, ranges: int, blocks: pa.Table) -> pa.Table:
    """Write one shard and return its metadata and partial counts for downstream tables.

    An n-gram's first value is its Kneser-Ney count: the raw count at the highest order, and the
    continuation count (distinct preceding words) at lower orders. Its last value is always the raw
    count. A context stores the sum of its n-grams' counts, and how many of those are 1, 2 and 3+.
    """
    kind, order, shard = (
        blocks[name][0].as_py() for name in ("kind", "order", "shard")
    )
    if kind == STORED:
        return blocks
    merged = _merge_blocks(blocks)
    downcast = (
        value.astype(np.min_scalar_type(value.max())) for value in merged.values
    )
    arrays = {"key": merged.keys} | {
        f"value{i}": value for i, value in enumerate(downcast)
    }
    counts = merged.values[0]
    occurrences = merged.values[-1]
    metadata = {
        "table": f"{kind}{order}",
        "shard": shard,
        "file": write_arrays(folder, "ngrams", arrays),
        "bytes": sum(array.nbytes for array in arrays.values()),
        "distinct": len(counts),
        "total": int(counts.sum()),
        "occurrences": int(occurrences.sum()),
        "counts_of_counts": [int((counts == n).sum()) for n in (1, 2, 3, 4)],
    }
    row = (STORED, order, shard, 0, 0, json.dumps(metadata).encode())
    results = [pa.record_batch([[value] for value in row], _BLOCK_ARROW_SCHEMA)]
    if kind == GRAMS and order > 1:
        contexts = _NgramCounts.of(
            merged.words[:-1], [counts, counts == 1, counts == 2, counts > 2]
        )
        results.append(contexts.blocks(CONTEXTS, order, ranges))
        lower_order = _NgramCounts.of(merged.words[1:], [counts > 0, occurrences])
        results.append(lower_order.blocks(GRAMS, order - 1, ranges))
    return pa.Table.from_batches(results)


def count_ngrams(texts: DataFrame, order: int, folder: str) -> tuple[int, list[dict]]:
    """Write n-gram tables for the binary `text` column. Return the shard count and file stats."""
    total_bytes = texts.agg(F.sum(octet_length("text") + 2)).first()[0] or 0
    shards = max(shuffle_partitions(texts.sparkSession), total_bytes // CHUNK_BYTES + 1)
    range_counts = _range_counts(shards)
    blocks = map_batches(
        texts, partial(_count_partition_ngrams, order, range_counts[0]), _BLOCK_SCHEMA
    )
    for _ in range(order):
        for ranges, next_ranges in pairwise(range_counts):
            blocks = _merge_and_repartition(blocks, ranges, next_ranges, shards)
        by_shard = blocks.repartitionById(shards, "shard").groupBy(
            "kind", "order", "shard"
        )
        blocks = by_shard.applyInArrow(
            lambda group: _write_shard(folder, range_counts[0], group), _BLOCK_SCHEMA
        )
    return shards, [json.loads(row.content) for row in blocks.collect()]
