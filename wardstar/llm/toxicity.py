"""Detect toxicity with multiple-instance learning: train on document labels, then flag sentences.

Each sentence gets a probability from its words and their stems, and a document's score is the
noisy-or of these. A single toxic sentence is therefore not diluted by the document's length.

Rows are scored independently, including those with null or duplicate ids. A null or empty text has
no sentences and gets the model's minimum score. Empty input produces empty output.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    lit,
    sqrt,
    try_divide,
    xxhash64,
)

from wardstar.llm import noisy_or
from wardstar.llm.corpus import document_id, sanitized_text
from wardstar.llm.groups import shuffle_partitions
from wardstar.llm.noisy_or import noisy_or_probability, softplus
from wardstar.llm.sentences import Sentences, split_sentences
from wardstar.llm.tasks import (
    Batches,
    rebatch_by_text_size,
    map_batches,
    run_starts,
    ship_library,
)
from wardstar.runtime.scratch import create_scratch_dir, stage

THRESHOLD = 0.5
DOCUMENTS_PER_LABEL = 8_000
MAX_FEATURES = 20_000
PENALTY = 3.0
BATCH_BYTES = 2**19
COUNTED_BYTES = 1_000_000

_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)
_FILTER_SHIFT = 44


def _find_feature_occurrences(
    vocabulary: np.ndarray, sentences: Sentences
) -> tuple[np.ndarray, np.ndarray]:
    """Return sentence and feature indices of matches in sorted `vocabulary`, in sentence order."""
    prefix_filter = np.zeros(1 << 64 - _FILTER_SHIFT, bool)
    prefix_filter[vocabulary >> _FILTER_SHIFT] = True
    sentence_chunks, feature_chunks = [], []
    for hashes in sentences.features:
        candidates = np.flatnonzero(
            prefix_filter[(hashes >> _FILTER_SHIFT).view(np.int64)]
        )
        feature_idx = np.searchsorted(vocabulary, hashes[candidates]).clip(
            max=len(vocabulary) - 1
        )
        is_match = vocabulary[feature_idx] == hashes[candidates]
        sentence_chunks.append(sentences.of_word[candidates[is_match]])
        feature_chunks.append(feature_idx[is_match])
    sentence_idx = np.concatenate(sentence_chunks)
    feature_idx = np.concatenate(feature_chunks)
    order = np.argsort(sentence_idx, kind="stable")
    return sentence_idx[order], feature_idx[order]


class _FeatureMatches(NamedTuple):
    """Each sentence's `text` index and span, and each match's `sentence` and `feature` indices."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray


def _match_features(vocabulary: np.ndarray, texts: list[str]) -> _FeatureMatches:
    results, offset = [], 0
    for chunk in split_sentences(texts):
        sentence_idx, feature_idx = _find_feature_occurrences(vocabulary, chunk)
        results.append(
            (chunk.text, chunk.start, chunk.end, offset + sentence_idx, feature_idx)
        )
        offset += len(chunk.text)
    return _FeatureMatches(*map(np.concatenate, zip(*results)))


def _group_by_text(
    text_idx: np.ndarray, n_texts: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group `values` into one list per text. They must already be sorted by `text_idx`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(n_texts + 1)), values
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights, capped at `max_features` during training."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def judge(self, texts: list[str], threshold: float) -> pa.StructArray:
        text_idx, start, end, sentence_idx, feature_idx = _match_features(
            self.vocabulary, texts
        )
        evidence = softplus(
            self.bias
            + np.bincount(sentence_idx, self.weights[feature_idx], len(text_idx))
        )
        doc_scores = noisy_or_probability(
            softplus(self.leak) + np.bincount(text_idx, evidence, len(texts))
        )
        sentence_scores = noisy_or_probability(evidence)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_idx, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), threshold
        )
        is_flagged = sentence_scores >= cutoffs[text_idx]
        fields = [column[is_flagged] for column in (start, end, sentence_scores)]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        spans_by_text = _group_by_text(text_idx[is_flagged], len(texts), spans)
        return pa.StructArray.from_arrays(
            [doc_scores, spans_by_text], ["score", "sentences"]
        )


def _stratified_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Sample up to `per_label` labelled texts per class, weighted by the inverse sampling rate."""
    valid = labels.select(
        document_id(), (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    deduplicated = valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    eligible = stage(
        deduplicated.join(docs.select(document_id()), "doc_id", "left_semi")
    )
    label_counts = dict(eligible.groupBy("toxic").count().collect())

    def sample_class(label: bool) -> DataFrame:
        total = label_counts.get(label, 1)
        id_hash = xxhash64("doc_id")
        # Prefilter with a wide margin, or every task would send its own top rows to a single task.
        is_candidate = (id_hash / 2.0**64 + 0.5) * total <= 2 * per_label + 100
        sampled = (
            eligible.filter((col("toxic") == label) & is_candidate)
            .orderBy(id_hash)
            .limit(per_label)
        )
        return sampled.withColumn("weight", lit(max(1.0, total / per_label)))

    sampled_labels = broadcast(sample_class(True).union(sample_class(False)))
    texts = docs.select(document_id(), sanitized_text()).join(sampled_labels, "doc_id")
    partitioned = texts.repartition(shuffle_partitions(docs.sparkSession), "doc_id")
    return partitioned.groupBy("doc_id", "toxic", "weight").agg(
        F.max("text").alias("text")
    )


def _feature_postings(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the distinct (hash, text index) pairs for each feature type, sorted by hash."""
    postings = defaultdict(lambda: (np.empty(0, np.uint64), np.empty(0, np.intp)))
    for chunk in split_sentences(texts):
        word_text_idx = chunk.text[chunk.of_word]
        for feature_type, hashes in enumerate(chunk.features):
            seen_hashes, text_idx = postings[feature_type]
            unique_hashes, inverse = np.unique(
                np.append(seen_hashes, hashes), return_inverse=True
            )
            pair_keys = np.sort(
                inverse * len(texts) + np.append(text_idx, word_text_idx)
            )
            feature_idx, text_idx = np.divmod(
                pair_keys[run_starts(pair_keys)], len(texts)
            )
            postings[feature_type] = unique_hashes[feature_idx], text_idx
    return list(postings.values())


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts that contain each feature, per batch."""
    for batch in rebatch_by_text_size(batches, COUNTED_BYTES):
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for hashes, text_idx in _feature_postings(batch["text"].to_pylist()):
            starts = run_starts(hashes)
            n_toxic = np.add.reduceat(is_toxic[text_idx], starts, dtype=np.int64)
            counts = {
                "toxic": n_toxic,
                "clean": np.diff(starts, append=len(hashes)) - n_toxic,
            }
            yield pa.record_batch({"hash": hashes[starts].view(np.int64)} | counts)


def _select_vocabulary(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted feature hashes most associated with toxic texts, and their z-scores."""
    toxic_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    counts = map_batches(sample, _count_features, "hash long, toxic long, clean long")
    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    residual = n_toxic * (1 - toxic_rate) - n_clean * toxic_rate
    z_score = try_divide(
        residual, sqrt((n_toxic + n_clean) * toxic_rate * (1 - toxic_rate))
    )
    # Also require an odds ratio above 2: common words get high z-scores if toxic texts run longer.
    is_predictive = (n_toxic > 1) & (residual > n_clean * toxic_rate) & (z_score > 2)
    stats = counts.groupBy("hash").agg(
        z_score.alias("lean"), is_predictive.alias("is_telling")
    )
    ranked = stats.filter("is_telling").orderBy(desc("lean"), "hash")
    top_features = ranked.limit(max_features).toArrow()
    hashes = top_features["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], top_features["lean"].to_numpy()[order]


def _extract_sparse_features(
    vocabulary: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        matches = _match_features(vocabulary, batch["text"].to_pylist())
        text_idx = matches.text[matches.sentence]
        feature_cols = {
            "sentences": np.bincount(matches.text, minlength=len(batch)),
            "sentence": _group_by_text(
                text_idx, len(batch), matches.sentence.astype(np.int32)
            ),
            "feature": _group_by_text(
                text_idx, len(batch), matches.feature.astype(np.int32)
            ),
        }
        yield pa.record_batch(
            {c: batch[c] for c in ("doc_id", "toxic", "weight")} | feature_cols
        )


def _collect_training_bags(sample: DataFrame, vocabulary: np.ndarray) -> noisy_or.Bags:
    """Collect the sample's sparse features to the driver. The texts stay on the executors."""
    schema = (
        "doc_id long, toxic boolean, weight double,"
        " sentences long, sentence array<int>, feature array<int>"
    )
    features = map_batches(
        sample, partial(_extract_sparse_features, vocabulary), schema
    )
    table = features.toArrow().sort_by("doc_id")
    bag_idx = pc.list_parent_indices(table["sentence"]).to_numpy()
    sentence_idx = pc.list_flatten(table["sentence"]).to_numpy()
    instance_keys, instance_of_entry = np.unique(
        bag_idx << 32 | sentence_idx, return_inverse=True
    )
    n_with_features = np.bincount(instance_keys >> 32, minlength=len(table))
    return noisy_or.Bags(
        label=table["toxic"].to_numpy(),
        weight=table["weight"].to_numpy(),
        blank_instances=table["sentences"].to_numpy() - n_with_features,
        bag_of_instance=instance_keys >> 32,
        instance_of_entry=instance_of_entry,
        feature_of_entry=pc.list_flatten(table["feature"]).to_numpy().astype(np.intp),
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int = DOCUMENTS_PER_LABEL,
    max_features: int = MAX_FEATURES,
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Train a model on the documents that `labels(doc_id, toxic)` marks as toxic or clean.

    Training uses the full text of at most `documents_per_label` documents per class, sampled by
    id hash. Null ids and labels are ignored, and an id with conflicting labels counts as toxic.
    With no labels, the model flags nothing. A feature's L1 penalty is `penalty` divided by the
    z-score of its association with toxic texts, which keeps spurious features out of the model.
    """
    scratch_dir = create_scratch_dir(docs.sparkSession, "toxicity")
    sample = stage(_stratified_sample(docs, labels, documents_per_label), scratch_dir)
    vocabulary, z_scores = _select_vocabulary(sample, max_features)
    bags = _collect_training_bags(sample, vocabulary)
    scratch_dir.remove()
    weights, bias, leak = noisy_or.fit(bags, penalty / z_scores)
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias, leak)


def _predict_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> Column:
    ship_library(docs.sparkSession)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})], BATCH_BYTES)
        return pa.concat_arrays(
            [model.judge(b["text"].to_pylist(), threshold) for b in batches]
        )

    return predict(sanitized_text())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and flagged `sentences` as `(start, end, score)`.

    Sentences that reach `threshold` are flagged. If only the document score reaches it, the
    highest-scoring sentence is flagged. Offsets are in code points, and `end` is exclusive.
    """
    scored = docs.select(
        document_id(), _predict_toxicity(docs, model, threshold).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, with all their columns. Requires no shuffle."""
    return docs.filter(_predict_toxicity(docs, model, threshold)["score"] < threshold)
