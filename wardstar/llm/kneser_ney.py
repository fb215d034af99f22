"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

    p(w | h) = (c(hw) - D(c(hw)) + (D1 N1(h) + D2 N2(h) + D3 N3+(h)) p(w | shorter h)) / c(h)

An unseen context backs off to the lower-order probability unchanged. Unigrams are interpolated with
a uniform distribution over the vocabulary plus one unknown word.

Model files are never broadcast or collected. If their measured size fits on one machine, each
worker memory-maps them and scoring needs no shuffle. Otherwise, each chunk of texts sends its
distinct n-grams to the tasks that map their shards, and is scored from the responses.

A null or empty text is a single end token. Every row is counted and scored independently, even if
its id is null or duplicated. A model trained on an empty table contains only the unknown word and
scores everything 0.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardstar.llm.corpus import document_id, sanitized_text
from wardstar.llm.ngram_lookup import (
    REQUEST_SCHEMA,
    SortedTable,
    excerpted_table,
    fetch_entries,
    mapped_table,
    build_shard_requests,
)
from wardstar.llm.ngram_tables import CONTEXTS, GRAMS, count_ngrams, token_windows
from wardstar.llm.tasks import (
    Batches,
    rebatch_by_text_size,
    map_batches,
    sizes_to_offsets,
    run_starts,
)
from wardstar.runtime.files import Location
from wardstar.runtime.scratch import create_scratch_dir, stage

# Without pruning, each additional order takes several times the space of the compressed corpus.
ORDER = 2
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
BATCH_BYTES = 2**22
MANIFEST = "model.json"
# Maximum model size to memory-map in full on every machine.
MAX_MAPPED_BYTES = 4 * 2**30

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """Table locations and the summary statistics needed for scoring."""

    folder: str
    files: dict[str, list[str | None]]
    size_bytes: int
    discounts: list[
        list[float]
    ]  # Per order, starting at 1: discounts for counts of 1, 2 and 3+.
    tokens: int
    vocabulary: int
    empty_context: list[int]

    @property
    def order(self) -> int:
        return len(self.discounts)


def estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the three discounts from counts-of-counts 1 to 4, with a fallback for sparse data."""
    n = [0, *map(int, counts_of_counts)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    discounts = [
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def train_ngram_model(
    docs: DataFrame, order: int = ORDER, folder: str | None = None
) -> NgramModel:
    """Train a model on all n-grams in `docs` and save it to `folder` (default: a scratch folder).

    Raises `FileExistsError` if the folder already contains a model.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    root = Location(spark, folder) if folder else create_scratch_dir(spark, "ngrams")
    if (root / MANIFEST).exists():
        raise FileExistsError((root / MANIFEST).uri)
    tables_dir = root.new_folder("tables")
    texts = docs.select(sanitized_text().cast("binary").alias("text"))
    shards, file_stats = count_ngrams(texts, order, tables_dir.qualified())

    def sum_stat(n: int, name: str) -> np.ndarray:
        return np.sum(
            [file[name] for file in file_stats if file["table"] == f"{GRAMS}{n}"],
            axis=0,
        )

    table_names = [
        f"{kind}{n}" for kind in (GRAMS, CONTEXTS) for n in range(1, order + 1)
    ]
    files = {name: [None] * shards for name in table_names}
    for file in file_stats:
        files[file["table"]][file["shard"]] = file["file"]
    counts_of_counts = [
        np.zeros(4) + sum_stat(n, "counts_of_counts") for n in range(1, order + 1)
    ]
    vocab_size = int(sum_stat(1, "distinct"))
    n1 = int(counts_of_counts[0][0])
    n2 = int(counts_of_counts[0][1])
    model = NgramModel(
        folder=tables_dir.qualified(),
        files=files,
        size_bytes=sum(file["bytes"] for file in file_stats),
        discounts=[estimate_discounts(counts) for counts in counts_of_counts],
        tokens=int(sum_stat(1, "occurrences")),
        vocabulary=vocab_size,
        empty_context=[int(sum_stat(1, "total")), n1, n2, vocab_size - n1 - n2],
    )
    (root / MANIFEST).create_text(
        json.dumps(asdict(model) | {"folder": tables_dir.name})
    )
    return model


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    root = Location(spark, folder)
    fields = json.loads((root / MANIFEST).read_text())
    return NgramModel(**fields | {"folder": (root / fields["folder"]).qualified()})


def _tables(
    order: int, open_table: Callable[[str, int], SortedTable]
) -> dict[str, SortedTable]:
    widths = {f"{GRAMS}{n}": 1 if n == order else 2 for n in range(1, order + 1)}
    widths |= {f"{CONTEXTS}{n}": 4 for n in range(2, order + 1)}
    return {name: open_table(name, width) for name, width in widths.items()}


def _lookup_ngrams_by_table(words: list[np.ndarray]) -> dict[str, list[np.ndarray]]:
    """Map each table name to the slice of each token's n-gram that forms its lookup key."""
    ngrams = {f"{GRAMS}{n}": words[-n:] for n in range(1, len(words) + 1)}
    return ngrams | {f"{CONTEXTS}{n}": words[-n:-1] for n in range(2, len(words) + 1)}


def _scores(
    model: NgramModel,
    tables: Mapping[str, SortedTable],
    texts: pa.RecordBatch | pa.Table,
) -> dict:
    words, token_counts = token_windows(texts["text"].to_pylist(), model.order)
    ngrams_by_table = _lookup_ngrams_by_table(words)

    def look_up(table: str) -> list[np.ndarray]:
        return tables[table].look_up(ngrams_by_table[table])

    probs = np.full(token_counts.sum(), 1 / (model.vocabulary + 1))
    for n, discounts in enumerate(model.discounts, 1):
        values = look_up(f"{GRAMS}{n}")
        if n == 1:
            occurrences, (total, *counts_of_counts) = values[-1], model.empty_context
        else:
            total, *counts_of_counts = look_up(f"{CONTEXTS}{n}")
        discounted = (
            values[0]
            - np.array([0, *discounts])[np.minimum(values[0], 3).astype(np.intp)]
        )
        backoff_mass = sum(
            discount * count for discount, count in zip(discounts, counts_of_counts)
        )
        np.divide(discounted + backoff_mass * probs, total, out=probs, where=total > 0)
    add_one_probs = (occurrences + 1) / (model.tokens + model.vocabulary + 1)
    starts = sizes_to_offsets(token_counts)[:-1]
    return {
        "doc_id": texts["doc_id"],
        "n_tokens": token_counts,
        "n_known": np.add.reduceat(occurrences > 0, starts, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
        "score": np.add.reduceat(np.log10(probs), starts),
    }


def _score_with_mapped_tables(
    model: NgramModel, batches: Batches
) -> Iterator[pa.RecordBatch]:
    tables = _tables(model.order, partial(mapped_table, model.folder, model.files))
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        yield pa.record_batch(_scores(model, tables, batch))


def _assign_chunk_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, batch in enumerate(
        rebatch_by_text_size(batches, BATCH_BYTES), first_chunk_id
    ):
        yield batch.append_column(
            "chunk", pa.array(np.full(len(batch), chunk_id, np.int64))
        )


def _generate_lookup_requests(
    order: int, shards: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = batch["chunk"].to_numpy()
        for start, end in pairwise([*run_starts(chunk_ids), len(batch)]):
            words, _ = token_windows(batch["text"][start:end].to_pylist(), order)
            for table, ngrams in _lookup_ngrams_by_table(words).items():
                yield build_shard_requests(chunk_ids[start], table, shards, ngrams)


def _score_with_distributed_lookup(texts: DataFrame, model: NgramModel) -> DataFrame:
    # Materialize so that on task retry each text stays in the chunk that requested its n-grams.
    chunks = stage(
        map_batches(texts, _assign_chunk_ids, "doc_id long, text binary, chunk long")
    )
    build_requests = partial(
        _generate_lookup_requests, model.order, len(model.files[f"{GRAMS}1"])
    )
    responses = fetch_entries(
        map_batches(chunks, build_requests, REQUEST_SCHEMA), model.folder, model.files
    )

    def score_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        tables = _tables(model.order, partial(excerpted_table, chunk_responses))
        return pa.table(_scores(model, tables, chunk))

    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(score_chunk, _SCORES_SCHEMA)
    )


def score_documents(
    docs: DataFrame, model: NgramModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per row.

    `score` is the text's log10 probability. `base_score` is an add-one unigram baseline, which
    shows how much the contexts contribute. `n_known` counts in-vocabulary tokens. Models larger
    than `max_mapped_bytes` use distributed lookups, which changes the plan but not the results.
    """
    texts = docs.select(document_id(), sanitized_text().cast("binary").alias("text"))
    if model.size_bytes <= max_mapped_bytes:
        scores = map_batches(
            texts, partial(_score_with_mapped_tables, model), _SCORES_SCHEMA
        )
    else:
        scores = _score_with_distributed_lookup(texts, model)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
