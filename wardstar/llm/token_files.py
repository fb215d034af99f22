"""Store a corpus as a single stream of token ids in compressed, random-access files.

Documents are sorted by ascending id, each followed by an end token. Null ids sort first, and rows
with duplicate ids are all kept, ordered by text. A null or empty text encodes to just the end
token. An empty table produces an empty index.

Each file holds whole documents: the arrays of an `AddressableCode`, plus `doc_id`, `id_is_null` and
`offsets` for its documents. The Parquet table `index` lists the files with their offsets in the
stream. It is written last, so its presence marks the output as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, expr, get, lit

from wardstar.llm.addressable_codes import AddressableCode, encode
from wardstar.llm.array_files import open_arrays, write_arrays
from wardstar.llm.corpus import document_id, sanitized_text
from wardstar.llm.groups import long_array, shuffle_partitions
from wardstar.llm.tasks import (
    Batches,
    rebatch_by_text_size,
    split_ranges_by_size,
    map_batches,
    sizes_to_offsets,
    run_starts,
    to_binary,
)
from wardstar.llm.token_ids import BATCH_BYTES, encoder_for, broadcast_vocabulary
from wardstar.runtime.files import Location
from wardstar.runtime.scratch import stage

FILE_TOKENS = 2**22
TOKENS_PER_READ = 2**17
INDEX = "index"


def _write_file(
    folder: str, chunks: list[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> str:
    doc_ids, token_ids, doc_lengths = zip(*chunks)
    doc_ids = pa.concat_arrays(doc_ids)
    doc_metadata = {
        "doc_id": doc_ids.fill_null(0).to_numpy(),
        "id_is_null": doc_ids.is_null().cast(pa.uint8()).to_numpy(),
        "offsets": sizes_to_offsets(np.concatenate(doc_lengths)),
    }
    return write_arrays(folder, "dac", encode(np.concatenate(token_ids)) | doc_metadata)


def _write_partition(
    folder: str, vocabulary: Broadcast, end_id: int, file_tokens: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(vocabulary.value)
    files, sizes, buffer, buffered_tokens = [], [], [], 0

    def flush() -> None:
        nonlocal buffer, buffered_tokens
        files.append(_write_file(folder, buffer))
        sizes.append(buffered_tokens)
        buffer, buffered_tokens = [], 0

    for batch in rebatch_by_text_size(batches, min(BATCH_BYTES, 2 * file_tokens)):
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        buffer.append((batch["doc_id"], token_ids, np.diff(offsets)))
        buffered_tokens += len(token_ids)
        if buffered_tokens >= file_tokens:
            flush()
    if buffer:
        flush()
    if files:
        partition_ids = [TaskContext.get().partitionId()] * len(files)
        starts = sizes_to_offsets(sizes)[:-1]
        yield pa.record_batch(
            {"file": files, "n_tokens": sizes, "part": partition_ids, "before": starts}
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize `docs` and write them to `folder` in files of about `file_tokens` tokens.

    `folder` must be accessible to all executors. Raises `FileExistsError` if it already has an
    index.
    """
    spark = docs.sparkSession
    root = Location(spark, folder)
    if (root / INDEX).exists():
        raise FileExistsError((root / INDEX).uri)
    data_dir = root.new_folder("tokens")
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    partitioned = docs.select(document_id(), "text").repartitionByRange("doc_id")
    ordered = partitioned.select("doc_id", sanitized_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    task = partial(
        _write_partition, data_dir.qualified(), vocabulary, end_id, file_tokens
    )
    files = stage(
        map_batches(ordered, task, "file string, n_tokens long, part long, before long")
    )
    totals = dict(files.groupBy("part").sum("n_tokens").collect())
    partition_offsets = sizes_to_offsets(
        [totals.get(i, 0) for i in range(max(totals, default=0))]
    )
    file_start = get(long_array(partition_offsets), col("part").cast("int")) + col(
        "before"
    )
    relative_path = concat(lit(f"{data_dir.name}/"), "file")
    index = files.select(
        relative_path.alias("file"), file_start.alias("start"), "n_tokens"
    )
    index.write.parquet((root / INDEX).uri)


def _read_files(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        arrays = open_arrays(folder, entry["file"])
        decoder = AddressableCode(arrays)
        offsets = arrays["offsets"]
        doc_ids = pa.array(arrays["doc_id"], mask=arrays["id_is_null"].astype(bool))
        for start, end in split_ranges_by_size(np.diff(offsets), TOKENS_PER_READ):
            chunk_offsets = offsets[start : end + 1]
            token_ids = decoder.take(np.arange(chunk_offsets[0], chunk_offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": entry["start"] + chunk_offsets[:-1],
                    "n_tokens": np.diff(chunk_offsets),
                    "ids": to_binary(token_ids, chunk_offsets - chunk_offsets[0]),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `doc_id`, `start` (stream offset), `n_tokens` and `ids` (little-endian 32-bit)."""
    root = Location(spark, folder)
    index = spark.read.parquet((root / INDEX).uri).repartition(
        shuffle_partitions(spark), "file"
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(index, partial(_read_files, root.qualified()), schema)


def _read_positions(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    current_file = decoder = None
    for batch in batches:
        file_starts = batch["start"].to_numpy()
        positions = batch["position"].to_numpy()
        for start, end in pairwise([*run_starts(file_starts), len(batch)]):
            if batch["file"][start].as_py() != current_file:
                current_file = batch["file"][start].as_py()
                decoder = AddressableCode(open_arrays(folder, current_file))
            token_ids = decoder.take(positions[start:end] - file_starts[start]).astype(
                np.int64
            )
            yield pa.record_batch(
                {"position": positions[start:end], "token_id": token_ids}
            )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return `(position, token_id)` for each distinct `position` within the stream's bounds."""
    spark = positions.sparkSession
    root = Location(spark, folder)
    blocks = expr(
        f"sequence(start DIV {FILE_TOKENS}, (start + n_tokens) DIV {FILE_TOKENS})"
    )
    index = spark.read.parquet((root / INDEX).uri).withColumn("block", explode(blocks))
    distinct_positions = positions.select(col("position").cast("long")).distinct()
    positions_by_file = (
        distinct_positions.withColumn("block", expr(f"position DIV {FILE_TOKENS}"))
        .join(index, "block")
        .filter("position >= start AND position < start + n_tokens")
        .repartition("start")
        .sortWithinPartitions("start", "position")
    )
    task = partial(_read_positions, root.qualified())
    return map_batches(positions_by_file, task, "position long, token_id long")
