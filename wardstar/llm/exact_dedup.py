"""Sort-based exact deduplication.

The normalized bytes are range-partitioned on sampled bounds, Spark's external sort makes equal
texts adjacent, and each text is compared in full with the previous one. Equality never relies on a
hash.

The partition key is a text prefix, the text's digest and the id. This keeps the sample small
regardless of text length, and avoids skew from common prefixes and heavily duplicated texts. The
first and last runs of each partition are then compared in full to merge runs that span partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, regexp_replace, sha2, substring

from wardstar.llm.corpus import (
    document_id,
    document_key,
    select_distinct_documents,
    sanitized_text,
)
from wardstar.llm.tasks import Batches, map_batches
from wardstar.runtime.scratch import stage

SORT_PREFIX_BYTES = 32
# A run id is the partition id followed by a counter of this many bits.
RUN_BITS = 38

_MARKED_RUNS_SCHEMA = "doc_id long, identity string, text_sha256 string, run long, leads boolean, edge binary"


def normalize_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace runs to one space, without trimming, and return UTF-8 bytes."""
    # Single spaces are already normalized, so the pattern skips them.
    pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return regexp_replace(text, pattern, " ").cast("binary")


def _mark_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Assign ids to runs of equal texts. Append boundary rows with the first and last run's text."""
    run_id = TaskContext.get().partitionId() << RUN_BITS
    first_run_id = run_id + 1
    first_text = None
    last_text = None
    for batch in batches:
        texts = batch["content"]
        text_changed = pc.not_equal(texts[1:], texts[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate([[texts[0].as_py() != last_text], text_changed])
        run_ids = run_id + np.cumsum(is_run_start)
        if first_text is None:
            first_text = texts[0].as_py()
        run_id = int(run_ids[-1])
        last_text = texts[-1].as_py()
        columns = {name: batch[name] for name in ("doc_id", "identity", "text_sha256")}
        nulls = pa.nulls(len(batch), pa.binary())
        marked = pa.record_batch(
            columns | {"run": run_ids, "leads": is_run_start, "edge": nulls}
        )
        yield marked
    if first_text is not None:
        boundary_texts = {first_run_id: first_text, run_id: last_text}
        rows = [
            {"run": boundary_id, "edge": text}
            for boundary_id, text in boundary_texts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, marked.schema)


def _sorted_runs(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        document_id(),
        document_key(),
        normalize_whitespace(sanitized_text()).alias("content"),
    )
    prefix = substring("content", 1, SORT_PREFIX_BYTES)
    keyed = texts.withColumns({"opening": prefix, "text_sha256": sha2("content", 256)})
    by_id = asc_nulls_last("doc_id")
    partitioned = keyed.repartitionByRange("opening", "text_sha256", by_id)
    ordered = partitioned.sortWithinPartitions(
        "opening", "text_sha256", "content", by_id, "identity"
    )
    return map_batches(ordered, _mark_runs, _MARKED_RUNS_SCHEMA)


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `identity` per row.

    Null and empty texts are treated as equal. Exactly one row per group is marked `kept`, even if
    that row is repeated: the one with the smallest id, with nulls ordered last. Empty input
    returns no rows.
    """
    marked = stage(_sorted_runs(docs))
    members = marked.filter("leads IS NOT NULL").drop("edge")
    runs = members.groupBy("run").agg(
        F.min("doc_id").alias("run_id"), count("*").alias("size")
    )
    # Each window holds at most one row per sort partition.
    text_window = Window.partitionBy("edge")
    boundary_runs = marked.filter("leads IS NULL").select("run", "edge")
    merged_runs = boundary_runs.join(runs, "run").select(
        "run",
        F.min("run").over(text_window).alias("first_run"),
        F.min("run_id").over(text_window).alias("group_id"),
        F.sum("size").over(text_window).alias("total"),
    )
    return members.join(runs.join(merged_runs, "run", "left"), "run").selectExpr(
        "doc_id",
        "coalesce(group_id, run_id) AS keep_id",
        "coalesce(total, size) AS group_size",
        "leads AND run = coalesce(first_run, run) AS kept",
        "text_sha256",
        "identity",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the `kept` row of each duplicate group, with all columns and its original text."""
    return select_distinct_documents(docs, exact_duplicate_groups(docs).filter("kept"))
