"""Test that the large-table path derives the same fact rows using few shuffles of few columns."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import broadcast, lit

from tests.large_paths import as_if_large, max_shuffle_partitions, shuffled_columns
from tests.support import row_multiset, settings
from wardstar.model.star_tables import DIM_PATIENT, FACT_ENCOUNTERS
from wardstar.operators import asof
from wardstar.operators.joins import union_by_name
from wardstar.operators.keys import assign_surrogate_keys
from wardstar.operators.timeline import MIN_SLICE_ROWS_SETTING
from wardstar.warehouse.facts import derive_facts
from wardstar.warehouse.star import StarSchema


@pytest.mark.parametrize(
    ("hot", "least", "parts"), [("0", 999, 1), ("0", 10, 2), ("NULL", 10, 2)]
)
def test_asof_self_join_shuffles_each_row_once(spark, hot, least, parts):
    df = spark.range(400).selectExpr(
        "id",
        f"if(id % 3 = 0, {hot}, nullif(id % 40, 1)) AS who",
        "nullif(pmod(hash(id), 30), 5) AS start",
        "nullif(pmod(hash(-id), 30), 6) AS stop",
    )
    with settings(spark, {MIN_SLICE_ROWS_SETTING: least}):
        result_dfs = asof.asof_next_within(
            df, by="who", row_id="id", after="stop", time="start", name="next"
        )
    input_rows = df.collect()

    def find_next_start(row):
        starts = (
            other.start
            for other in input_rows
            if other.who == row.who and other.id != row.id
        )
        candidates = (
            start for start in starts if None not in (start, row.who, row.stop)
        )
        return min((start for start in candidates if start > row.stop), default=None)

    assert len(result_dfs) == parts
    assert shuffled_columns(result_dfs[0]) == [set(df.columns)]
    assert row_multiset(union_by_name(result_dfs)) == row_multiset(
        (*row, find_next_start(row)) for row in input_rows
    )


def test_repartitioned_facts_match_batch_facts(spark, awkward):
    src, star = awkward.src, awkward.warehouse.star()
    expected_df = derive_facts(src["encounters"], src, star)
    broadcast_tables = {
        name: broadcast(star[name]) for name in star if name != DIM_PATIENT.name
    }
    star = StarSchema({**star, **broadcast_tables}, star.rules)
    with as_if_large(spark, task_rows=src["encounter_diagnoses"].count()):
        facts_df = derive_facts(src["encounters"], src, star, is_whole=True)
        assert max_shuffle_partitions(facts_df) > 0
        assert (
            sum("discharge_date" in columns for columns in shuffled_columns(facts_df))
            == 2
        )
        assert row_multiset(facts_df.select(*expected_df.columns)) == row_multiset(
            expected_df
        )


def test_initial_load_surrogate_keys_match_assignment_on_full_fact_rows(awkward):
    facts_df = awkward.warehouse.star().facts("*")
    rekeyed_df = assign_surrogate_keys(
        facts_df.drop("encounter_sk"), FACT_ENCOUNTERS.key, "encounter_sk", lit(0)
    )
    assert row_multiset(rekeyed_df) == row_multiset(facts_df)
