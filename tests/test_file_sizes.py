"""Test that stored tables are compact and compatible with other Parquet readers."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from wardstar.sources.store import TableStore


def test_sorted_ids_compress_to_under_one_byte_each(spark, tmp_path):
    ids = range(10**12, 10**12 + 300_000, 3)
    TableStore(spark, str(tmp_path)).save(
        "ids", spark.range(ids.start, ids.stop, ids.step, 1)
    )
    (file,) = Path(tmp_path).rglob("part-*.parquet")
    assert file.stat().st_size < len(ids)
    assert pq.read_table(file)["id"].to_pylist() == list(ids)
