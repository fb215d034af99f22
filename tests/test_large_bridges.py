"""Test that large bridge tables are built with few shuffles and bounded task sizes."""

from __future__ import annotations

from tests.large_paths import as_if_large, shuffled_columns
from tests.support import row_multiset
from wardstar.warehouse.bridges import diagnosis_links


def test_diagnoses_are_shuffled_once(spark, awkward):
    diagnoses_df = awkward.src["encounter_diagnoses"]
    star = awkward.warehouse.star()
    expected = row_multiset(diagnosis_links(diagnoses_df, star))
    with as_if_large(spark, task_rows=diagnoses_df.count() // 2):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
        bridge_df = diagnosis_links(diagnoses_df, star)
        payload_columns = [
            columns - {"encounter_id"} for columns in shuffled_columns(bridge_df)
        ]
        assert payload_columns == [
            {"diagnosis_id", "diagnosis_sequence"},
            {"encounter_sk"},
        ]
        assert row_multiset(bridge_df) == expected
