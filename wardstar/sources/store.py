"""Publish a set of Parquet tables atomically.

A run writes new directories and never modifies existing ones. Publishing creates one small manifest
that lists the directories of every table; readers use the latest manifest::

    <location>/versions/0000000007.json
    <location>/data/run-<id>/<table>-<id>/part-*.parquet

A table consists of one or more directories, called layers: a base layer plus delta layers that are
merged on read, so a small update writes only the changed rows. The large base layer of a clustered
table is partitioned by `key_bucket`, so a small update also reads only the relevant partitions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardstar.operators.joins import join_on, union_by_name
from wardstar.operators.pruning import MAX_BUCKETS, KeySet, bucket_of, exclude_keys
from wardstar.runtime.files import Location
from wardstar.runtime.scratch import create_scratch_dir, stage

MAX_LAYERS = 8
# Delta layers are compacted into the base layer once their total size exceeds both this byte
# threshold and this fraction of the base layer's size.
FOLD_BYTES = 64 * 2**20
FOLD_SHARE = 0.25

BUCKET = "key_bucket"
BUCKETS_SETTING = "spark.wardstar.keyBuckets"
BUCKETS = 8

# Parquet v2 pages delta-encode sorted ids, using only a few bits per value.
FILE_FORMAT = {"compression": "zstd", "parquet.writer.version": "v2"}


class ConcurrentPublish(RuntimeError):
    """Raised when another run published first. Nothing was committed, so it is safe to retry."""


@dataclass(frozen=True)
class Layer:
    """A data directory. If `overrides` is set, it supersedes earlier rows with matching keys."""

    path: str
    overrides: bool
    buckets: int = 0


@dataclass(frozen=True)
class StoredTable:
    schema: str
    layers: Sequence[Layer]
    key: Sequence[str] = ()
    nullable_key: bool = False
    shared_key: bool = False
    cluster_by: str | None = None

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return join_on(left, right, self.key, how, null_safe=self.nullable_key)

    def without(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        if (
            len(self.key) == 1
            and not self.nullable_key
            and (self.key[0], "bigint") in df.dtypes
        ):
            return exclude_keys(df, keys_df, self.key[0])
        return self.join(df, keys_df, "left_anti")


def _bucket_count(spark: SparkSession) -> int:
    count = int(spark.conf.get(BUCKETS_SETTING, str(BUCKETS)))
    if count < 1 or MAX_BUCKETS % count:
        raise ValueError(
            f"{BUCKETS_SETTING} must be a power of two up to {MAX_BUCKETS}"
        )
    return count


def _schema_of(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


class Snapshot(Mapping[str, DataFrame]):
    """A view of the tables at one version, isolated from versions published later."""

    def __init__(
        self,
        location: Location,
        version: int,
        tables: Mapping[str, StoredTable],
        properties: Mapping[str, str],
    ) -> None:
        self.location = location
        self.version = version
        self.properties = dict(properties)
        self._tables = dict(tables)
        self._opened: dict[tuple[Layer, ...], DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise KeyError(f"{self.location.uri} has no table {name}")
        table = self._tables[name]
        if (layers := tuple(table.layers)) not in self._opened:
            self._opened[layers] = self._read(table)
        return self._opened[layers]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        # Iterate over a copy, since another thread may add a table to an open transaction.
        return iter(list(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's layer directories, oldest first."""
        return [
            f"{self.location.uri}/{layer.path}" for layer in self._tables[name].layers
        ]

    def rows_of(self, name: str, keys: KeySet, column: str) -> DataFrame:
        """Read a table's rows whose `column` is in `keys`, pruning partitions where possible."""
        table = self._tables[name]
        if column != table.cluster_by:
            return keys.select(self._read(table), column)
        return keys.confirm(self._read(table, keys), column)

    def _scan(
        self, table: StoredTable, layers: Sequence[Layer], keys: KeySet | None = None
    ) -> DataFrame:
        """Read one partitioned layer, or any number of unpartitioned layers."""
        reader = self.location.spark.read
        buckets = layers[0].buckets
        paths = [f"{self.location.uri}/{layer.path}" for layer in layers]
        if not buckets:
            return reader.schema(table.schema).parquet(*paths)
        df = reader.schema(f"{table.schema}, {BUCKET} int").parquet(*paths)
        if keys is not None:
            df = df.filter(col(BUCKET).isin(keys.buckets(buckets)))
        return df.drop(BUCKET)

    def _read(self, table: StoredTable, keys: KeySet | None = None) -> DataFrame:
        """Merge layers on read. The large base layer is only anti-joined to the upserted keys."""
        base, *deltas = table.layers
        base_df = self._scan(table, [base], keys)
        if keys is not None:
            base_df = keys.candidates(base_df, table.cluster_by)
        if upsert_layers := [layer for layer in deltas if layer.overrides]:
            # Deduplicate non-unique keys: Spark cannot split skewed partitions on the right side
            # of an anti join.
            upserted_keys = self._scan(table, upsert_layers).select(*table.key)
            upserted_keys = (
                upserted_keys.distinct() if table.shared_key else upserted_keys
            )
            if keys is None:
                base_df = table.without(base_df, upserted_keys)
            else:
                base_df = table.join(base_df, upserted_keys, "left_anti")
        return (
            self._read_changes(table, deltas).unionByName(base_df)
            if deltas
            else base_df
        )

    def _read_changes(self, table: StoredTable, layers: Sequence[Layer]) -> DataFrame:
        if not any(layer.overrides for layer in layers[1:]):
            return self._scan(table, layers)
        changes = union_by_name(
            self._scan(table, [layer]).selectExpr(
                "*", f"{n} _layer", f"{layer.overrides} _hides"
            )
            for n, layer in enumerate(layers)
        )
        latest = (
            changes.filter("_hides")
            .groupBy(*table.key)
            .agg(F.max("_layer").alias("_newest"))
        )
        current = table.join(changes, latest, "left").filter(
            "_layer >= coalesce(_newest, 0)"
        )
        return current.select(*changes.columns).drop("_layer", "_hides")


class Transaction(Snapshot):
    """The uncommitted next version, invisible to readers until `publish`. It reads its own writes.

    Use it as a context manager: exiting without publishing rolls back its writes. Each write
    returns the written rows, read back from storage. Different tables may be written from
    different threads.
    """

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base.location, base.version + 1, base._tables, base.properties)
        self._data = (self.location / "data").new_folder("run")
        self._scratch = create_scratch_dir(self.location.spark, "draft")
        self._keep_data = False

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._scratch.remove()
        if not self._keep_data:
            self._data.remove()

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result for the lifetime of the transaction."""
        return stage(df, self._scratch)

    def replace(
        self, name: str, df: DataFrame, cluster_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`, optionally clustered for lookups on `cluster_by`."""
        table = StoredTable(_schema_of(df), [], cluster_by=cluster_by)
        layer = self._write(name, table, df, overrides=False)
        self._tables[name] = replace(table, layers=[layer])
        return self[name]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table."""
        return self._extend(name, df, overrides=False)

    def patch(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        *,
        nullable_key: bool = False,
        shared_key: bool = False,
    ) -> DataFrame:
        """Upsert `df` into the table, replacing all existing rows with a matching key.

        Set `shared_key` if many rows in `df` may have the same key.
        """
        if name in self:
            key_options = {
                "key": key,
                "nullable_key": nullable_key,
                "shared_key": shared_key,
            }
            self._tables[name] = replace(self._tables[name], **key_options)
        return self._extend(name, df, overrides=True)

    def publish(self) -> Snapshot:
        """Atomically commit all tables written so far, making them visible to readers."""
        tables = {name: asdict(table) for name, table in sorted(self._tables.items())}
        manifest = {
            "version": self.version,
            "properties": self.properties,
            "tables": tables,
        }
        manifest_file = self.location / f"versions/{self.version:010d}.json"
        # The manifest may exist even after an unexpected error, so the data must be retained.
        self._keep_data = True
        try:
            manifest_file.create_text(json.dumps(manifest, indent=1))
        except FileExistsError as error:
            self._keep_data = False
            raise ConcurrentPublish(manifest_file.uri) from error
        return Snapshot(self.location, self.version, self._tables, self.properties)

    def _write(
        self, name: str, table: StoredTable, df: DataFrame, *, overrides: bool
    ) -> Layer:
        """Write `df` as the next layer of `table`."""
        path = f"data/{self._data.name}/{name}-{uuid4().hex[:8]}"
        buckets = (
            _bucket_count(self.location.spark)
            if table.cluster_by and not table.layers
            else 0
        )
        partition_cols = [BUCKET] if buckets else []
        if buckets:
            df = df.withColumn(BUCKET, bucket_of(table.cluster_by, buckets))
        if table.cluster_by:
            df = df.sortWithinPartitions(*partition_cols, table.cluster_by)
        writer = df.write.options(**FILE_FORMAT)
        writer.parquet(
            f"{self.location.uri}/{path}", partitionBy=partition_cols or None
        )
        return Layer(path, overrides, buckets)

    def _extend(self, name: str, df: DataFrame, *, overrides: bool) -> DataFrame:
        if name not in self:
            return self.replace(name, df)
        table = self._tables[name]
        if _schema_of(df) != table.schema:
            raise ValueError(f"{name} holds {table.schema}, not {_schema_of(df)}")
        layer = self._write(name, table, df, overrides=overrides)
        written_df = self._read(replace(table, layers=[layer]))
        if not written_df.isEmpty():
            self._tables[name] = self._compact(
                name, replace(table, layers=[*table.layers, layer])
            )
        return written_df

    def _compact(self, name: str, table: StoredTable) -> StoredTable:
        """Compact layers as needed to limit read amplification.

        Rewrite the whole table if the delta layers are too large. Otherwise, merge only the delta
        layers once the table exceeds `MAX_LAYERS`.
        """
        base_size, *delta_sizes = (
            (self.location / layer.path).size() for layer in table.layers
        )
        if sum(delta_sizes) > max(FOLD_BYTES, base_size * FOLD_SHARE):
            retained = []
        elif len(table.layers) > MAX_LAYERS:
            retained = table.layers[:1]
        else:
            return table
        to_compact = table.layers[len(retained) :]
        df = self._read(replace(table, layers=to_compact))
        overrides = any(layer.overrides for layer in to_compact)
        compacted = self._write(
            name, replace(table, layers=retained), df, overrides=overrides
        )
        return replace(table, layers=[*retained, compacted])


class TableStore:
    """Versioned tables under `location`, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.location = (
            Location(spark, location)
            if location
            else create_scratch_dir(spark, "store")
        )

    def latest(self) -> Snapshot:
        """Return the latest published snapshot, or an empty version 0 if there is none."""
        snapshots = self.history(1)
        return snapshots[0] if snapshots else Snapshot(self.location, 0, {}, {})

    def history(self, count: int | None = None) -> list[Snapshot]:
        """Return all published snapshots, or the last `count`, oldest first."""
        versions = self.location / "versions"
        return [
            self._open(versions / name) for name in versions.last_names("*.json", count)
        ]

    def superseded_folders(self, keep_versions: int) -> list[str]:
        """List the directories referenced only by versions older than the last `keep_versions`.

        The store never deletes published data; a retention job may delete these directories.
        """
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        paths = [
            {path for name in v for path in v.folders(name)} for v in self.history()
        ]
        return sorted(
            set().union(*paths[:-keep_versions]).difference(*paths[-keep_versions:])
        )

    def draft(self) -> Transaction:
        return Transaction(self.latest())

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table, publish it, and return the published table."""
        with self.draft() as txn:
            txn.replace(name, df)
            return txn.publish()[name]

    def _open(self, file: Location) -> Snapshot:
        manifest = json.loads(file.read_text())
        tables = {
            name: StoredTable(
                **{**table, "layers": [Layer(**layer) for layer in table["layers"]]}
            )
            for name, table in manifest["tables"].items()
        }
        return Snapshot(
            self.location, manifest["version"], tables, manifest["properties"]
        )
