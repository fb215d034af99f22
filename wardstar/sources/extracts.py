"""Read source extracts and change feeds with their declared schemas, in batch or as streams."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wardstar.model.source_tables import EXTRACTS, CHANGE_FEEDS
from wardstar.model.spec import Tables, TableSpec
from wardstar.runtime.files import Location
from wardstar.runtime.session import run_concurrently
from wardstar.sources.store import TableStore

FILES_PER_BATCH_SETTING = "spark.wardstar.filesPerBatch"
FILES_PER_BATCH = 1000

_SPECS = {spec.name: spec for spec in (*EXTRACTS, *CHANGE_FEEDS)}


class SchemaMismatch(ValueError):
    """Raised when a file is missing a declared column or stores it with a different type."""


class Extracts(Mapping[str, DataFrame]):
    """The source tables in `folder`, each a Parquet file or directory named `<table>.parquet`.

    Spark reads a missing column as null, which a load would then persist. Each table's schema is
    therefore validated on first access, raising `SchemaMismatch` on failure. Change feeds and
    streamed tables accumulate files from many deliveries, so each of their files is also checked
    for missing columns.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._sound: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        self._refuse(
            self._mismatches(_SPECS[name], each_file=_SPECS[name] in CHANGE_FEEDS)
        )
        return self._read(name)

    def __contains__(self, name: object) -> bool:
        return name in _SPECS and Location(self.spark, self._path(name)).exists()

    def __iter__(self) -> Iterator[str]:
        return (name for name in _SPECS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source.

        A backlog is processed in micro-batches of up to `files_per_batch` files, which defaults to
        the session's `FILES_PER_BATCH_SETTING`. No files are skipped.
        """
        self._refuse(self._mismatches(_SPECS[name], each_file=True))
        default_limit = self.spark.conf.get(
            FILES_PER_BATCH_SETTING, str(FILES_PER_BATCH)
        )
        reader = self.spark.readStream.schema(_SPECS[name].schema)
        reader = reader.option("maxFilesPerTrigger", files_per_batch or default_limit)
        if Location(self.spark, self._path(name)).is_file():
            return reader.option("pathGlobFilter", f"{name}.parquet").parquet(
                self.folder
            )
        return reader.parquet(self._path(name))

    def verified(self, specs: Iterable[TableSpec] = EXTRACTS) -> Extracts:
        """Validate table schemas concurrently and report all mismatches in a single error."""
        results = run_concurrently(
            self.spark, (partial(self._mismatches, spec) for spec in specs)
        )
        self._refuse([error for table_errors in results for error in table_errors])
        return self

    def delivery(self) -> str:
        """Hash the URIs, sizes and modification times of extract files, excluding change feeds."""

        def stat_files(name: str) -> list[tuple]:
            return (
                [(file.uri, *file.stamp()) for file in self._files(name)]
                if name in self
                else []
            )

        stats = run_concurrently(
            self.spark, (partial(stat_files, spec.name) for spec in EXTRACTS)
        )
        return hashlib.sha256(repr(stats).encode()).hexdigest()

    @staticmethod
    def _refuse(errors: list[str]) -> None:
        if errors:
            raise SchemaMismatch("; ".join(errors))

    def _mismatches(self, spec: TableSpec, *, each_file: bool = False) -> list[str]:
        if spec.name not in self._sound:
            dtypes = dict(self.spark.read.parquet(self._path(spec.name)).dtypes)
            errors = [
                f"{spec.name}.{field.name} is {dtypes.get(field.name, 'missing')}, not {field.type}"
                for field in spec.fields
                if dtypes.get(field.name) != field.type
            ]
            if errors:
                return errors
            self._sound.add(spec.name)
        for file in self._files(spec.name) if each_file else ():
            if file.uri not in self._sound:
                if missing := sorted(
                    set(spec.columns).difference(file.parquet_columns())
                ):
                    return [
                        f"{spec.name}.{name} is missing in {file.uri}"
                        for name in missing
                    ]
                self._sound.add(file.uri)
        return []

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SPECS[name].schema).parquet(self._path(name))

    def _files(self, name: str) -> list[Location]:
        return [
            Location(self.spark, unquote(uri))
            for uri in sorted(self._read(name).inputFiles())
        ]

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def get_delivery_id(src: Tables) -> str | None:
    """Return a fingerprint of the extract files, or None if `src` is not an `Extracts` instance."""
    return src.delivery() if isinstance(src, Extracts) else None


def open_sources(spark: SparkSession, location: str) -> Tables:
    """Open the latest published source tables at `location`, falling back to validated extracts."""
    return TableStore(spark, location).latest() or Extracts(spark, location).verified()
