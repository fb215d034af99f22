"""Test the noisy-OR model's held-out accuracy and toxic span detection. The insults are made up."""

from __future__ import annotations

import re
import tracemalloc
import zlib

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import row_multiset, index_by_first_column
from wardstar.llm import noisy_or
from wardstar.llm.corpus import read_table
from wardstar.llm.queries import toxicity_scores
from wardstar.llm.sentences import MAX_WORDS, split_sentences
from wardstar.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model

INSULTS = ("grumbwit", "grumbhead", "snarfle")
LABELS = [(n, int(n % 4 == 0)) for n in range(240)]
ROWS = [
    (
        n,
        f"{generate_text(n, 40)} {generate_text(-n, 3)} {INSULTS[n % 3] * toxic} {generate_text(n + 500, 37)}",
    )
    for n, toxic in LABELS
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (0, 1), (0, 0), (9999, 1)]
    labels_df = spark.createDataFrame(
        LABELS + edge_case_labels, "doc_id long, toxic int"
    )
    return train_toxicity_model(
        documents(spark, ROWS + ROWS[:5]), labels_df, documents_per_label=120
    )


def test_held_out_accuracy_on_shared_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scored_df = toxicity_scores(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    toxic, clean = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (1, 0)
    )
    assert (toxic[:, None] > clean).mean() > 0.97
    assert (toxic >= 0.5).mean() > 0.85 and (clean >= 0.5).mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    flipped = [(n, y ^ (zlib.crc32(str(n).encode()) % 5 == 0)) for n, y in LABELS]
    corpus_dirs = [
        write_corpus(tmp_path_factory.mktemp("corpus"), ROWS, x)
        for x in (LABELS, flipped)
    ]
    first, second = (
        row_multiset(toxicity_scores(spark, corpus_dir)) for corpus_dir in corpus_dirs
    )
    assert first == second and sum(row[1] for row in first) == len(
        set(flipped) - set(LABELS)
    )


def test_detects_single_toxic_sentence_at_end_of_long_text(spark, model):
    clean = generate_text(1, 20_000)
    text = f"😀 {clean}\nBo GRUMBWIT snarfle co! {generate_text(2, 20)}"
    scores = index_by_first_column(
        score_toxicity(documents(spark, [(1, text), (2, clean)]), model)
    )
    assert scores[1].score > 0.9 and scores[2].score < 0.1 and not scores[2].sentences
    assert [text[s.start : s.end] for s in scores[1].sentences] == [
        "Bo GRUMBWIT snarfle co"
    ]


def test_document_score_is_noisy_or_of_sentence_scores(model):
    result = model.judge(["bo co. do grumbish. eo fo\ngo"], threshold=0.0)[0].as_py()
    prob_all_clean = np.prod(
        [1 - sentence["score"] for sentence in result["sentences"]]
    )
    assert len(result["sentences"]) == 4
    assert result["score"] == pytest.approx(
        1 - prob_all_clean / (1 + np.exp(model.leak))
    )


def test_log_loss_gradient_matches_finite_differences():
    labels = np.array([1, 0, 1])
    weights = np.array([1, 2, 1.5])
    blank_counts = np.array([2, 0, 3])
    instances = [(0, [0, 1]), (0, [1]), (1, [0, 0])]
    entries = np.array(
        [(i, f) for i, (_, features) in enumerate(instances) for f in features]
    ).T
    bags = noisy_or.Bags(
        labels, weights, blank_counts, np.array([bag for bag, _ in instances]), *entries
    )

    def loss(theta):
        prob_clean = (1 + np.exp(theta[2])) ** -blank_counts.astype(float) / (
            1 + np.exp(theta[3])
        )
        for bag_index, features in instances:
            prob_clean[bag_index] /= 1 + np.exp(theta[2] + theta[features].sum())
        return -(weights * np.log(np.where(labels, 1 - prob_clean, prob_clean))).sum()

    params = np.array([0.7, 1.9, -2.0, -3.0])
    numerical_grad = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(4) * 1e-6
    ]
    assert noisy_or.loss_gradient(bags, params) == pytest.approx(
        numerical_grad, rel=1e-5
    )


def test_splits_sentences_and_hashes_words_case_insensitively():
    texts = ["", "Éa b. c!? \n", "...", "w " * (MAX_WORDS + 1), "éA"]
    (chunk,) = split_sentences(texts)
    spans = [
        texts[t][start:end] for t, start, end in zip(chunk.text, chunk.start, chunk.end)
    ]
    assert spans == ["Éa b", "c", " ".join("w" * MAX_WORDS), "w", "éA"]
    words = re.findall(r"\w+", " ".join(texts).lower())
    assert len(set(zip(words, chunk.features[0]))) == len(set(chunk.features[0])) == 4


@pytest.mark.parametrize("stretch_chars", [1, 7, 500])
def test_chunk_size_does_not_affect_sentences_or_features(stretch_chars):
    texts = [(text or "")[:3000] for _, text in EDGE_CASE_ROWS] + [
        "a" + " " * 900 + "b",
        "w " * 200,
    ]

    def concat_columns(chunks):
        parts = (
            (c.text, c.start, c.end, c.start[c.of_word], *c.features) for c in chunks
        )
        return [np.concatenate(column).tolist() for column in zip(*parts)]

    assert concat_columns(split_sentences(texts, stretch_chars)) == concat_columns(
        split_sentences(texts)
    )


def test_scoring_large_text_has_bounded_peak_memory(model):
    text = generate_text(1, 20_000) * 200 + " Bo grumbwit snarfle co!"
    tracemalloc.start()
    result = model.judge([text], threshold=0.5)[0].as_py()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [text[s["start"] : s["end"]] for s in result["sentences"]] == [
        "Bo grumbwit snarfle co"
    ]
    assert peak_bytes < 6 * len(text)


def test_edge_case_rows_are_scored_and_retained(spark, model, odd_docs):
    scores = score_toxicity(odd_docs, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in scores
    )
    assert row_multiset(
        drop_toxic(documents(spark, [*EDGE_CASE_ROWS, ROWS[0]]), model)
    ) == row_multiset(odd_docs)


@pytest.mark.parametrize("labels", [[], [(4, 0), (12, 0)]])
def test_model_trained_without_toxic_labels_drops_nothing(
    spark, odd_docs, no_docs, labels
):
    null_model = train_toxicity_model(
        odd_docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert drop_toxic(odd_docs, null_model).count() == len(EDGE_CASE_ROWS)
    assert score_toxicity(no_docs, null_model).count() == 0
