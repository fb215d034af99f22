"""End-to-end CLI tests, from data generation to reporting."""

from __future__ import annotations

import pytest

from wardstar.cli import main


def test_generate_load_audit_report(spark, tmp_path, capsys):
    source_dir, warehouse_dir, audit_dir, output_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    assert main(["generate", source_dir, "--encounters", "500"]) == 0
    calendar_args = ["--calendar", "2024-01-01", "2026-12-31"]
    assert main(["load", source_dir, warehouse_dir, "--strict", *calendar_args]) == 0
    assert main(["audit", source_dir, warehouse_dir, audit_dir]) == 0
    assert (
        main(["report", warehouse_dir, "monthly_encounters", "--save", output_dir]) == 0
    )
    assert (
        spark.read.parquet(output_dir).selectExpr("sum(total_encounters)").first()[0]
        == 500
    )
    assert main(["report", warehouse_dir, "readmission_rate"]) == 0
    assert "Specialty 1" in capsys.readouterr().out


def test_rejected_load_exits_with_status_one(awkward, tmp_path):
    assert main(["load", awkward.source_dir, str(tmp_path), "--strict"]) == 1


def test_unknown_report_is_a_usage_error(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        main(["report", str(tmp_path), "no_such_report"])
