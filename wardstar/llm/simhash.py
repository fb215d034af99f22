"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Text is split into words on ASCII whitespace, with A-Z lowercased. Every shingle of consecutive
words, including repeats, is hashed with XXH64; a text shorter than a shingle counts as one shingle.
A fingerprint bit is set if it is set in more than half of the hashes, so ties resolve to 0. Null,
empty or blank text has fingerprint 0 and is matched like any other document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, explode
from xxhash import xxh64_intdigest

from wardstar.llm.components import connected_components
from wardstar.llm.corpus import (
    document_id,
    document_key,
    select_distinct_documents,
    sanitized_text,
)
from wardstar.llm.groups import salt_bucket, with_group_totals
from wardstar.llm.pigeonring import spanning_links
from wardstar.llm.tasks import Batches, rebatch_by_text_size, map_batches
from wardstar.runtime.scratch import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BATCH_BYTES = 2**21

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _shingles(text: bytes, size: int) -> Iterable[bytes]:
    words = text.lower().split()
    return map(b" ".join, zip(*(words[i:] for i in range(min(size, len(words))))))


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    shingle_hashes = [
        np.fromiter(
            map(xxh64_intdigest, _shingles(text, shingle_words), repeat(SEED)), "<u8"
        )
        for text in texts
    ]
    counts = np.array([len(hashes) for hashes in shingle_hashes])
    hash_bytes = np.concatenate(shingle_hashes).view(np.uint8).reshape(-1, 8)
    bins = np.repeat(np.arange(len(texts)) * 256, counts)
    # Counting byte values first takes 8 passes over the hashes instead of 64.
    histograms = (
        np.bincount(bins + column, minlength=256 * len(texts))
        for column in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _fingerprint_partition(
    shingle_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        fingerprints = _compute_fingerprints(batch["text"].to_pylist(), shingle_words)
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def simhash_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `identity` and the 64-bit `fingerprint` (as a long) for every row."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts = docs.select(
        document_id(), document_key(), sanitized_text().cast("binary").alias("text")
    )
    fingerprint_fn = partial(_fingerprint_partition, shingle_words)
    return map_batches(
        texts, fingerprint_fn, "doc_id long, identity string, fingerprint long"
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add `component_id`, the minimum `doc_id` in each connected component of similar fingerprints.

    Identical fingerprints are deduplicated into one node, so duplicates add no search cost.
    """
    salted = stage(fingerprints).withColumn("lane", salt_bucket("doc_id"))
    nodes = stage(
        salted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), collect_set("lane").alias("lanes")
        )
    )
    roots = connected_components(
        spanning_links(nodes.select("fingerprint"), max_distance)
    )
    with_roots = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = stage(with_roots.withColumn("root", coalesce("root", "fingerprint")))
    components = with_group_totals(
        with_roots, "root", "fingerprint", component_id=F.min("first_id")
    )
    salted_lookup = components.select(
        "fingerprint", "component_id", explode("lanes").alias("lane")
    )
    return salted.join(salted_lookup, ["fingerprint", "lane"]).select(
        *fingerprints.columns, "component_id"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `identity`, `fingerprint` and `component_id` per row, including duplicates.

    Rows with null ids can connect other rows but never supply the `component_id`, which is null
    only if every id in the group is null. Empty input returns no rows.
    """
    return group_fingerprints(simhash_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep each group's lowest-id document with all its columns, deduplicating repeated rows."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return select_distinct_documents(docs, groups.filter("doc_id <=> component_id"))
