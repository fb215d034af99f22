"""Look up n-grams in stored tables by binary search over memory-mapped shards.

A worker either maps every shard its texts need, or fetches just the required entries from the
workers that map those shards. Local lookup avoids a shuffle. Distributed lookup supports models
too large for one machine, because each shard is opened by a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardstar.llm.array_files import open_arrays
from wardstar.llm.ngram_tables import hash_ngrams, shard_slices
from wardstar.llm.tasks import Batches, from_binary, map_batches, to_binary

REQUEST_SCHEMA = "chunk long, table string, shard long, keys binary"
_RESPONSE_SCHEMA = "chunk long, table string, entries binary"

# Maps each table name to its shard file names, with None for empty shards.
ShardFiles = Mapping[str, Sequence[str | None]]


def _search(keys: np.ndarray, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an index and a match flag per query key. `keys` must be sorted and non-empty."""
    idx = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return idx, keys[idx] == query_keys


@dataclass(frozen=True)
class SortedTable:
    """A sharded lookup table.

    `columns(shard)` returns the sorted keys followed by `width` value arrays, or an empty list if
    the shard is empty.
    """

    columns: Callable[[int], list[np.ndarray]]
    shards: int
    width: int

    def look_up(self, words: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each value column for the given n-grams, with 0 for missing entries."""
        query_keys, inverse = np.unique(hash_ngrams(words), return_inverse=True)
        results = np.zeros((self.width, len(query_keys)))
        for shard, key_slice in shard_slices(query_keys, self.shards):
            if columns := self.columns(shard):
                idx, found = _search(columns[0], query_keys[key_slice])
                results[:, key_slice] = [value[idx] * found for value in columns[1:]]
        return [value[inverse] for value in results]


def mapped_table(folder: str, files: ShardFiles, table: str, width: int) -> SortedTable:
    """Open a full table. Shards are memory-mapped lazily, and workers share their pages."""

    @cache
    def load_shard(shard: int) -> list[np.ndarray]:
        filename = files[table][shard]
        return (
            list(open_arrays(folder, filename, reused=True).values())
            if filename
            else []
        )

    return SortedTable(load_shard, len(files[table]), width)


def build_shard_requests(
    chunk_id: int, table: str, shards: int, words: list[np.ndarray]
) -> pa.RecordBatch:
    """Deduplicate the n-gram keys and build one request row for each shard they map to."""
    keys = np.unique(hash_ngrams(words))
    shard_ids, key_slices = zip(*shard_slices(keys, shards))
    offsets = np.array([0, *(key_slice.stop for key_slice in key_slices)])
    metadata = {"chunk": [chunk_id] * len(shard_ids), "table": [table] * len(shard_ids)}
    return pa.record_batch(
        metadata | {"shard": shard_ids, "keys": to_binary(keys, offsets)}
    )


def _serve_requests(
    folder: str, files: ShardFiles, batches: Batches
) -> Iterator[pa.RecordBatch]:
    open_shard = lru_cache(maxsize=1)(partial(open_arrays, folder))

    def read_entries(table: str, shard: int, query_keys: bytes) -> bytes:
        if not files[table][shard]:
            return b""
        columns = list(open_shard(files[table][shard]).values())
        idx, found = _search(columns[0], np.frombuffer(query_keys, np.uint64))
        return np.stack(
            [column[idx[found]] for column in columns], 1, dtype=np.uint64
        ).tobytes()

    for batch in batches:
        entries = map(
            read_entries,
            *(batch[name].to_pylist() for name in ("table", "shard", "keys")),
        )
        responses = pa.array(entries, pa.binary())
        yield batch.select(["chunk", "table"]).append_column("entries", responses)


def fetch_entries(requests: DataFrame, folder: str, files: ShardFiles) -> DataFrame:
    """Fetch matching entries for each `REQUEST_SCHEMA` row. Tasks open one shard at a time."""
    by_shard = requests.repartition("table", "shard").sortWithinPartitions(
        "table", "shard"
    )
    return map_batches(
        by_shard, partial(_serve_requests, folder, files), _RESPONSE_SCHEMA
    )


def excerpted_table(excerpts: pa.Table, table: str, width: int) -> SortedTable:
    """Build an in-memory subset of `table` from one chunk's lookup responses."""
    payloads = excerpts.filter(pc.equal(excerpts["table"], table))[
        "entries"
    ].combine_chunks()
    entries = from_binary(payloads, "uint64")[0].reshape(-1, 1 + width)
    sort_idx = np.argsort(entries[:, 0])
    columns = [column[sort_idx] for column in entries.T] if len(entries) else []
    return SortedTable(lambda _: columns, 1, width)
