"""Tests for declared schemas and the source layer."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.support import row_multiset
from wardstar.model.source_tables import SPECIALTIES
from wardstar.sources.extracts import Extracts, SchemaMismatch


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, tmp_path):
    invalid_table = pa.table({"specialty_id": ["1"], "specialty_name": ["Eye"]})
    pq.write_table(invalid_table, tmp_path / "specialties.parquet")
    with pytest.raises(
        SchemaMismatch, match="specialty_id is string.*specialty_code is missing"
    ):
        Extracts(spark, tmp_path).verified([SPECIALTIES])
