"""Test that each pipeline stage removes exactly the test data injected for it."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, unpack_ids, write_corpus
from tests.llm.test_toxicity import LABELS, ROWS
from wardstar.llm.corpus import read_table
from wardstar.llm.secret_scan import REDACTION
from wardstar.runtime.scratch import stage

# Fake credential for testing.
SECRET = "3f9a1c7e5b2d8046aa"


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path, library_ids):
    long_text = generate_text(900, 3000)
    injected_rows = [
        (900, long_text),
        (901, long_text.replace(" ", "\n ")),
        (902, f"{long_text} bo"),
        (903, f"{generate_text(903, 40)} password={SECRET}"),
    ]
    corpus_dir = write_corpus(tmp_path, ROWS + injected_rows, LABELS)
    docs, dropped_ids = read_table(spark, corpus_dir, "documents"), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stage(transform(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            {
                row.doc_id
                for row in input_docs.join(docs, "doc_id", "left_anti").collect()
            }
        )
    assert dropped_ids == [
        {doc_id for doc_id, toxic in LABELS if toxic},
        {901},
        {902},
        set(),
    ]

    tokens_by_doc = defaultdict(tuple)
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
        .orderBy("start")
        .collect()
    ):
        tokens_by_doc[piece.doc_id] += unpack_ids(piece.ids)
    retained_rows = (
        (doc_id, text)
        for doc_id, text in ROWS + injected_rows
        if doc_id not in set.union(*dropped_ids)
    )
    assert tokens_by_doc == {
        doc_id: library_ids(text.replace(SECRET, REDACTION))
        for doc_id, text in retained_rows
    }


def test_handles_edge_cases_without_labels(spark, tmp_path):
    pieces = corpus_pipeline.run(
        spark, write_corpus(tmp_path, EDGE_CASE_ROWS)
    ).collect()
    expected_ids = [1, 4, 5, 9, 10, 11, 12, 13, 14, 14, None, -(2**63)]
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        expected_ids
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
