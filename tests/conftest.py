"""Shared fixtures for the Spark session, source directories and loaded warehouses."""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.hospitals import edge_case_hospital, sample_hospital
from tests.support import write_extracts
from wardstar.runtime.session import background_jobs, build_session
from wardstar.sources.extracts import Extracts
from wardstar.warehouse.build import run_full_load
from wardstar.warehouse.load import Warehouse

EXTRACTED_AT = datetime(2026, 1, 1)

# The tests run thousands of tiny jobs, so these settings favor low startup latency over throughput.
TINY_JOB_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose arithmetic that wrongly depends on the session zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings | TINY_JOB_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the shared test tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def start_cases(spark, request) -> Iterator[Callable[..., dict[object, Future]]]:
    """Run the jobs for all selected cases of a parametrized test concurrently.

    A single tiny job leaves most cores idle. `start_cases(param_name, job)` maps each value of
    `param_name` to a future for `job(value)`, which the corresponding test case waits on.
    """

    def submit_cases(param_name: str, job: Callable) -> dict[object, Future]:
        cases = (
            item for item in request.session.items if item.module is request.module
        )
        case_params = (
            case.callspec.params for case in cases if hasattr(case, "callspec")
        )
        return {
            p[param_name]: submit(job, p[param_name])
            for p in case_params
            if param_name in p
        }

    with background_jobs(spark) as submit:
        yield submit_cases


@dataclass(frozen=True)
class LoadedWarehouse:
    """Source extracts and the warehouse loaded from them. Tests must treat both as read-only."""

    src: Extracts
    warehouse_dir: str

    @property
    def source_dir(self) -> str:
        return self.src.folder

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.src.spark, self.warehouse_dir)

    def copy_to(self, target_dir: Path) -> LoadedWarehouse:
        """Return a copy of the warehouse that a test can modify, sharing the same extracts."""
        return LoadedWarehouse(
            self.src, str(shutil.copytree(self.warehouse_dir, target_dir / "warehouse"))
        )


def _load_warehouse(
    spark: SparkSession, source_dir: Path | str, target_dir: Path
) -> LoadedWarehouse:
    loaded = LoadedWarehouse(Extracts(spark, source_dir), str(target_dir / "warehouse"))
    run_full_load(loaded.warehouse, loaded.src, extracted_at=EXTRACTED_AT)
    return loaded


@pytest.fixture(scope="session")
def sample(spark, tmp_path_factory) -> LoadedWarehouse:
    tmp_dir = tmp_path_factory.mktemp("sample")
    return _load_warehouse(spark, write_extracts(tmp_dir, sample_hospital()), tmp_dir)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> LoadedWarehouse:
    tmp_dir = tmp_path_factory.mktemp("awkward")
    return _load_warehouse(
        spark, write_extracts(tmp_dir, edge_case_hospital()), tmp_dir
    )


@pytest.fixture(scope="session")
def shared(spark, data_dir, tmp_path_factory) -> LoadedWarehouse:
    return _load_warehouse(
        spark, data_dir / "sf0.001", tmp_path_factory.mktemp("shared")
    )
