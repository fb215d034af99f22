"""Test the sharded, memory-mapped Kneser-Ney model against a dictionary-based reference."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_stored_rows
from wardstar.llm import ngram_tables
from wardstar.llm.array_files import open_arrays
from wardstar.llm.kneser_ney import load_ngram_model, score_documents, train_ngram_model
from wardstar.llm.queries import language_model_scores


def ngrams(text, order):
    tokens = ["<s>"] * (order - 1) + (text or "").encode().lower().split() + ["</s>"]
    return list(zip(*(tokens[i:] for i in range(order))))


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in ngrams(text, order))
        }
        for n in range(order, 1, -1):
            self.counts[n - 1] = Counter(ngram[1:] for ngram in self.counts[n])
        self.discounts = {}
        self.total = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            count_of_counts, discounts = Counter(counts.values()), [0]
            if all(count_of_counts[c] for c in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                discounts = [
                    c - (c + 1) * y * count_of_counts[c + 1] / count_of_counts[c]
                    for c in (1, 2, 3)
                ]
            self.discounts[n] = [
                0,
                *(discounts if min(discounts) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.chance(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.total[context]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + self.freed[context] * lower_order_prob) / self.total[
            context
        ]

    def score(self, text):
        return sum(math.log10(self.chance(ngram)) for ngram in ngrams(text, self.order))


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    train_rows = EDGE_CASE_ROWS + [
        (n, generate_text(n, 200, vocabulary=n % 9 + 4)) for n in range(100, 140)
    ]
    eval_rows = EDGE_CASE_ROWS + [
        (99, generate_text(99, 300, vocabulary=8)),
        (98, "bo unseen co"),
    ]
    model = train_ngram_model(documents(spark, train_rows), order)
    reference = ReferenceModel([text for _, text in train_rows], order)
    scores = [
        row.score
        for row in score_documents(documents(spark, eval_rows), model).collect()
    ]
    assert sorted(scores) == pytest.approx(
        sorted(reference.score(text) for _, text in eval_rows)
    )
    assert model.discounts[-1] == pytest.approx(reference.discounts[order][1:])


@pytest.mark.parametrize("order", [1, 3])
def test_sharded_scoring_matches_fully_mapped_scoring(spark, no_docs, order):
    train_rows = EDGE_CASE_ROWS + [
        (n, generate_text(n, 200, vocabulary=9)) for n in range(100, 120)
    ]
    model = train_ngram_model(documents(spark, train_rows), order)
    eval_docs = documents(
        spark,
        EDGE_CASE_ROWS
        + [(99, generate_text(99, 300, vocabulary=12)), (98, "all unseen")],
    )
    fully_mapped_df = score_documents(eval_docs, model)
    sharded_df = score_documents(eval_docs, model, 0)
    assert Counter(sharded_df.collect()) == Counter(fully_mapped_df.collect())
    assert score_documents(no_docs, model, 0).count() == 0


def test_sharded_scoring_handles_empty_shards(spark):
    model = train_ngram_model(documents(spark, [(1, "one")]), 3)
    eval_docs = documents(
        spark, [(1, generate_text(1, 100, vocabulary=12)), (2, None), (3, "one")]
    )
    assert None in model.files["grams3"]
    fully_mapped_df = score_documents(eval_docs, model)
    sharded_df = score_documents(eval_docs, model, 0)
    assert sorted(sharded_df.collect()) == sorted(fully_mapped_df.collect())


def test_limiting_fan_out_does_not_change_model(odd_docs, monkeypatch):
    def read_model_contents(model):
        filenames = (name for shards in model.files.values() for name in shards if name)
        arrays = (
            array
            for name in filenames
            for array in open_arrays(model.folder, name).values()
        )
        return (
            model.discounts,
            model.empty_context,
            [array.tolist() for array in arrays],
        )

    baseline_model = train_ngram_model(odd_docs, 3)
    monkeypatch.setattr(ngram_tables, "MAX_FAN_OUT", 2)
    assert read_model_contents(train_ngram_model(odd_docs, 3)) == read_model_contents(
        baseline_model
    )


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceModel(
        [generate_text(n, 300, vocabulary=12) for n in range(5)], 3
    )
    words = [word for (word,) in reference.counts[1]] + [b"unseen"]
    for context in [("<s>", "<s>"), (b"bo", b"co"), (b"unseen", b"co")]:
        assert sum(
            reference.chance((*context, word)) for word in words
        ) == pytest.approx(1)


def test_shared_corpus_counts_are_exact_and_held_out_score_beats_baseline(
    spark, data_dir
):
    texts = dict(read_stored_rows(data_dir / "sf0.01"))
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    train_counts = Counter(
        word for n in texts.keys() - held_out_ids for word in ngrams(texts[n], 1)
    )
    total = train_counts.total()
    rows = language_model_scores(spark, str(data_dir / "sf0.01")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = np.array([train_counts[word] for word in ngrams(texts[row.doc_id], 1)])
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(counts),
            (counts > 0).sum(),
            total,
        )
        add_one_probs = (counts + 1) / (total + len(train_counts) + 1)
        assert row.base_score == pytest.approx(np.log10(add_one_probs).sum())
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_saved_model_is_sorted_memory_mapped_and_never_overwritten(
    spark, odd_docs, tmp_path
):
    model_dir = str(tmp_path / "a model")
    model = train_ngram_model(odd_docs, 3, model_dir)
    assert load_ngram_model(spark, model_dir) == model
    shards = [open_arrays(model.folder, name)["key"] for name in model.files["grams3"]]
    keys = np.concatenate(shards)
    assert (keys[1:] > keys[:-1]).all() and not any(
        shard.flags.owndata for shard in shards
    )
    with pytest.raises(FileExistsError):
        train_ngram_model(odd_docs, 3, model_dir)


def test_empty_input(odd_docs, no_docs):
    model = train_ngram_model(no_docs)
    assert score_documents(no_docs, model).count() == 0
    assert {row[2:] for row in score_documents(odd_docs, model).collect()} == {
        (0, 0.0, 0.0, 1.0)
    }
