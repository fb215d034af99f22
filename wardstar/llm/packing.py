"""Pack tokenized documents into training sequences, minimizing padding and document splits.

A document is split only if it exceeds the sequence length. The cutting-stock planner builds a plan
from the histogram of piece lengths. Pieces are then ranked by length, and each rank maps to one
slot in the plan, so tasks assign their pieces without coordination. Token ids are shuffled once.

Every row is packed, including rows with null or duplicate ids. Null or empty text encodes to just
`end_id`. Empty input returns no rows. Ties in length are broken by a hash of the document id, so
the output is deterministic for a given input and number of shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    get,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardstar.llm.corpus import document_id, sanitized_text
from wardstar.llm.cutting_stock import Pattern, plan_patterns
from wardstar.llm.groups import long_array, shuffle_partitions
from wardstar.llm.tasks import (
    Batches,
    rebatch_by_text_size,
    from_binary,
    map_batches,
    sizes_to_offsets,
    to_binary,
)
from wardstar.llm.token_ids import (
    BATCH_BYTES,
    ID_TYPE,
    encoder_for,
    narrowest_id_type,
    broadcast_vocabulary,
)
from wardstar.runtime.scratch import stage

SEQUENCE_LENGTH = 2048
SALT_BUCKETS_PER_PARTITION = 8

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def _tokenize_and_split(
    vocabulary: Broadcast, end_id: int, capacity: int, id_type: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(vocabulary.value)
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"], end_id)
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        start = (
            np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
        ) * capacity
        length = np.minimum(doc_lengths[doc_idx] - start, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_lengths[doc_idx],
                "ids": to_binary(ids.astype(id_type), sizes_to_offsets(length)),
            }
        )


def _rank_by_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` by ascending length. Frequent lengths are salted to avoid skew."""
    counts = np.array(
        [histogram.get(n, 0) for n in range(max(histogram, default=0) + 1)]
    )
    target_size = (
        counts.sum()
        // (shuffle_partitions(pieces.sparkSession) * SALT_BUCKETS_PER_PARTITION)
        + 1
    )
    bucket_counts = -(-counts // target_size)
    length = col("length").cast("int")
    salt = pmod(xxhash64("doc_id", "start"), get(long_array(bucket_counts), length))
    bucket = (get(long_array(sizes_to_offsets(bucket_counts)), length) + salt).cast(
        "int"
    )
    salted = pieces.withColumn("lane", bucket)
    sizes = dict(salted.groupBy("lane").count().collect())
    offsets = long_array(
        sizes_to_offsets([sizes.get(n, 0) for n in range(bucket_counts.sum())])
    )
    row_num = row_number().over(
        Window.partitionBy("lane").orderBy("doc_id", "start", "ids")
    )
    return salted.withColumn("rank", get(offsets, "lane") + row_num - 1).drop("lane")


def _build_placement_table(plan: list[Pattern]) -> np.ndarray:
    """Return (first rank, pieces per sequence, first sequence, offset) per pattern and length."""
    rows, first_seq = [], 0
    for pieces, copies in plan:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            rows.append((length, first_seq, count, copies, offset))
            offset += length * count
        first_seq += copies
    _, first_seq, count, copies, offset = (
        np.array(sorted(rows), np.int64).reshape(-1, 5).T
    )
    return np.stack([sizes_to_offsets(count * copies)[:-1], count, first_seq, offset])


def _assign_pieces_to_sequences(
    places: np.ndarray, id_type: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rank = batch["rank"].to_numpy()
        length = batch["length"].to_numpy()
        first_rank, count, first_seq, offset = places[
            :, np.searchsorted(places[0], rank, "right") - 1
        ]
        copy_idx, slot = np.divmod(rank - first_rank, count)
        ids, id_offsets = from_binary(batch["ids"], id_type)
        passthrough_cols = {
            name: batch[name] for name in ("doc_id", "start", "length", "doc_tokens")
        }
        placement_cols = {
            "ids": to_binary(ids.astype(ID_TYPE), id_offsets),
            "sequence_id": first_seq + copy_idx,
            "offset": offset + slot * length,
        }
        yield pa.record_batch(passthrough_cols | placement_cols)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per piece.

    Output columns are `doc_id`, `start`, `length`, `doc_tokens`, `ids`, `sequence_id` and `offset`.
    `start` is the piece's token offset in its document, and `ids` holds its tokens as little-endian
    32-bit integers. Sequence ids start at 0, and the pieces within a sequence are contiguous.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    id_type = narrowest_id_type(vocabulary.value, end_id)
    split_fn = partial(
        _tokenize_and_split, vocabulary, end_id, sequence_length, id_type
    )
    pieces = stage(
        map_batches(
            docs.select(document_id(), sanitized_text()), split_fn, _PIECE_SCHEMA
        )
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    assign_fn = partial(
        _assign_pieces_to_sequences,
        _build_placement_table(plan_patterns(histogram, sequence_length)),
        id_type,
    )
    schema = f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    return map_batches(_rank_by_length(pieces, histogram), assign_fn, schema)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, piece `offsets` and `ids`.

    Sequences are padded to `sequence_length` unless their token count is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    size = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(sequence_length)
    pad_bytes = np.array(pad_id, ID_TYPE).tobytes()
    padded = rpad(concatenated, (size * len(pad_bytes)).cast("int"), lit(pad_bytes))
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded.alias("ids"))
