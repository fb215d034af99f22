"""Tests for group totals and next-document lookups across range partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from tests.llm.corpora import documents
from tests.support import row_multiset
from wardstar.llm.groups import with_group_totals, with_next_document


def test_adds_group_totals_to_every_row_for_hot_and_rare_keys(spark):
    df = spark.range(3000).withColumn("key", expr("if(id % 3 = 0, -1, id DIV 3)"))
    actual_df = with_group_totals(df, "key", "id", size=F.count("*")).select(
        "id", "size"
    )
    assert row_multiset(actual_df) == row_multiset(
        (n, 2 if n % 3 else 1000) for n in range(3000)
    )


@pytest.mark.parametrize("count", [0, 1, 2, 700])
def test_next_document_follows_id_order_and_wraps_around(spark, count):
    ids = random.Random(count).sample(range(-(2**61), 2**61), count)
    docs = documents(spark, [(n, str(n)) for n in ids])
    actual_df = with_next_document(docs, {"size": length("text")}).select(
        "doc_id", "next.*"
    )
    ids.sort()
    assert row_multiset(actual_df) == row_multiset(
        (a, b, str(b), len(str(b))) for a, b in zip(ids, ids[1:] + ids[:1])
    )


def test_next_document_handles_null_and_duplicate_ids(spark):
    docs = documents(spark, [(2, "d"), (1, "c"), (None, "a"), (1, "b")])
    actual_df = with_next_document(docs, {}).select("text", "next.text")
    assert row_multiset(actual_df) == row_multiset(["ab", "bc", "cd", "db"])
