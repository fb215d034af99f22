"""Test sort-based exact deduplication against reference SQL and on groups spanning partitions."""

from __future__ import annotations

from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sql_result,
    write_corpus,
)
from tests.support import row_multiset, settings
from wardstar.llm import exact_dedup
from wardstar.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from wardstar.llm.queries import exact_duplicates
from wardstar.llm.statements import EXACT_DUPLICATES

MANY_SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}
HOT_KEY_ROWS = [(1000 - n, "the same" + " " * (1 + n % 3) + "text") for n in range(400)]
SHARED_PREFIX_ROWS = [
    (2000 + n, f"{generate_text(9, 30)} {n % 150}") for n in range(400)
]


def assert_matches_reference_sql(spark, corpus_dir):
    columns, expected = sql_result(corpus_dir, "documents", EXACT_DUPLICATES)
    actual_df = exact_duplicates(spark, str(corpus_dir))
    assert (actual_df.columns, row_multiset(actual_df)) == (
        columns,
        row_multiset(expected),
    )


def test_shared_corpus_matches_reference_sql(spark, data_dir):
    assert_matches_reference_sql(spark, data_dir / "sf0.01")


def test_handles_edge_cases_and_groups_spanning_batches_and_partitions(spark, tmp_path):
    with settings(spark, MANY_SMALL_PARTITIONS):
        assert_matches_reference_sql(
            spark,
            write_corpus(tmp_path, EDGE_CASE_ROWS + HOT_KEY_ROWS + SHARED_PREFIX_ROWS),
        )


def test_duplicates_and_shared_prefixes_do_not_skew_partitions(spark):
    with settings(spark, MANY_SMALL_PARTITIONS):
        run_rows = exact_dedup._sorted_runs(
            documents(spark, HOT_KEY_ROWS + SHARED_PREFIX_ROWS)
        ).collect()
    assert (
        max(Counter(row.run >> exact_dedup.RUN_BITS for row in run_rows).values()) < 80
    )


def test_dedup_keeps_one_unmodified_row_per_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes and not row_multiset(
        deduped_df
    ) - row_multiset(odd_docs)
    expected_ids = [1, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14, 14, None, -(2**63)]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected_ids)


def test_empty_input(no_docs):
    assert (
        exact_duplicate_groups(no_docs).count()
        == drop_exact_duplicates(no_docs).count()
        == 0
    )
