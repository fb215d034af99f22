"""Warehouse storage and atomic load transactions."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, when

from wardstar.functions.dates import wall_clock
from wardstar.model.rules import DEFAULT_RULES, BusinessRules
from wardstar.model.spec import TableSpec
from wardstar.model.star_tables import (
    FACT_ENCOUNTERS,
    LOAD_LOG,
    LOAD_TIMESTAMP,
    STAR_TABLES,
)
from wardstar.operators.constraints import (
    ConstraintViolation,
    conform_to_schema,
    count_violations,
)
from wardstar.operators.joins import is_small, union_by_name
from wardstar.operators.merge import MergeBatch
from wardstar.operators.pruning import KeySet
from wardstar.operators.skew import repartition_by_row_count
from wardstar.runtime.session import Submit, background_jobs
from wardstar.sources.literals import inline_rows
from wardstar.sources.store import Transaction, Snapshot, TableStore
from wardstar.warehouse import ledger
from wardstar.warehouse.star import StarSchema

_DELIVERY_KEY = "delivery"


class LoadTransaction:
    """An atomic warehouse load. Writes are visible only through `star` until `publish`.

    Each write returns the rows it wrote. Key, foreign key and not-null constraints are validated
    in the background.

    Set `is_batch` when the incoming rows are few relative to the target table. They are then staged
    first, so only matching rows are read from the target and the target is not shuffled.
    """

    def __init__(
        self, txn: Transaction, job: str, rules: BusinessRules, submit: Submit
    ) -> None:
        self.spark = txn.location.spark
        self.job = job
        self.rules = rules
        self.star = StarSchema(txn, rules)
        self.stamp = datetime.now(UTC).replace(tzinfo=None)
        self._draft = txn
        self._submit = submit
        self._checks: list[Future[Counter[str]]] = []
        self._written: dict[str, list[DataFrame]] = defaultdict(list)
        self._folders = {name: txn.folders(name) for name in txn}

    @property
    def delivery(self) -> str | None:
        """The extract delivery that the stored star schema is fully in sync with, if known."""
        return self._draft.properties.get(_DELIVERY_KEY)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result for the duration of the load."""
        return self._draft.stage(df)

    def upsert(
        self, spec: TableSpec, df: DataFrame, *, is_batch: bool = False
    ) -> DataFrame:
        """Update or insert rows by key, without deleting rows or changing surrogate keys."""
        written = self.rewrite(spec, self._offer(spec, df, is_batch).upserted())
        return self._numbered(spec, written, is_batch)

    def insert_missing(
        self, spec: TableSpec, df: DataFrame, *, is_batch: bool = False
    ) -> DataFrame:
        """Insert rows with new keys, leaving existing rows unchanged."""
        new_rows = self._offer(spec, df, is_batch).missing()
        if spec.name not in self.star:
            return self.replace(spec, new_rows)
        written = self._noted(
            spec, self._draft.append(spec.name, self._finish(spec, new_rows))
        )
        return self._numbered(spec, written, is_batch)

    def accumulate(self, spec: TableSpec, increments: DataFrame) -> DataFrame:
        """Add a batch of `increments`, unique by key, to a table of additive measures."""
        return self.rewrite(
            spec, self._offer(spec, increments, is_batch=True).accumulated()
        )

    def rewrite(
        self, spec: TableSpec, df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Write complete rows, replacing those that match on `by` (the table key by default)."""
        if spec.name not in self.star:
            return self.replace(spec, df)
        written = self._draft.patch(
            spec.name,
            self._finish(spec, df),
            by or spec.key,
            nullable_key=spec.nullable_key and not by,
            shared_key=bool(by),
        )
        return self._noted(spec, written)

    def update(self, spec: TableSpec, updates: DataFrame) -> DataFrame:
        """Update columns of existing rows from staged `updates`, unique by a single-column key.

        A delta layer covering most of a large table would trigger immediate compaction. Such an
        update rewrites the table in one pass instead, and unmatched rows keep their load timestamp.
        """
        (key,), target = spec.key, self.star[spec.name]
        columns = updates.drop(key).columns
        if is_small(updates) or 2 * (update_count := updates.count()) <= (
            target_count := target.count()
        ):
            df = self.star.matching(spec, updates).drop(*columns)
            return self.rewrite(spec, df.join(updates, key))
        updates = updates.toDF(*(f"_new_{name}" for name in updates.columns)).hint(
            "merge"
        )
        is_match = col(key) == col(f"_new_{key}")
        joined = repartition_by_row_count(
            target, key, target_count + update_count
        ).join(updates, is_match, "left")
        load_ts = wall_clock(self.stamp)
        new_values = {name: col(f"_new_{name}") for name in columns} | {
            LOAD_TIMESTAMP.name: load_ts
        }
        df = joined.withColumns(
            {
                name: when(is_match, value).otherwise(col(name))
                for name, value in new_values.items()
            }
        )
        table = self._draft.replace(
            spec.name, conform_to_schema(df, spec.fields), spec.cluster_by
        )
        return self._noted(spec, table.filter(col(LOAD_TIMESTAMP.name) == load_ts))

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df`."""
        written = self._draft.replace(
            spec.name, self._finish(spec, df), spec.cluster_by
        )
        return self._noted(spec, written)

    def verify(self) -> None:
        """Wait for all constraint checks and raise `ConstraintViolation` if any fails."""
        if violations := sum((check.result() for check in self._checks), Counter()):
            raise ConstraintViolation(violations)

    def publish(
        self,
        loaded_through: datetime | None = None,
        batch_id: int | None = None,
        delivery: str | None = None,
    ) -> StarSchema:
        """Commit all writes, or raise `ConstraintViolation` and commit nothing.

        The watermark (`loaded_through`) or `batch_id` is logged in the same commit, so it is always
        consistent with the data. Pass `delivery` only if every stored table in the star schema is
        now in sync with those extracts and the stored edits.
        """
        self._rebook_revenue()
        if delivery:
            self._draft.properties[_DELIVERY_KEY] = delivery
        elif any(spec.name in self._written for spec in STAR_TABLES):
            self._draft.properties.pop(_DELIVERY_KEY, None)
        log_entry = {
            "version": self._draft.version,
            "job": self.job,
            "loaded_through": loaded_through,
            "batch_id": batch_id,
            LOAD_TIMESTAMP.name: self.stamp,
        }
        self._draft.append(
            LOAD_LOG.name, inline_rows(self.spark, LOAD_LOG.fields, [log_entry])
        )
        self._draft.properties.update(self.rules.to_properties())
        self.verify()
        return StarSchema(self._draft.publish(), self.rules)

    def _offer(self, spec: TableSpec, df: DataFrame, is_batch: bool) -> MergeBatch:
        # The load timestamp is always generated, as is the surrogate key if the caller omits it.
        # The caller supplies all other columns.
        generated_cols = {LOAD_TIMESTAMP.name} | ({spec.surrogate} - set(df.columns))
        df = conform_to_schema(
            df, [field for field in spec.fields if field.name not in generated_cols]
        )
        target = self.star.get(spec.name)
        if not is_batch or target is None:
            return MergeBatch(spec, target, df)
        df = self.stage(df)
        return MergeBatch(
            spec, target, df, self.star.matching(spec, df), self._highest_key(spec)
        )

    def _highest_key(self, spec: TableSpec) -> Column | None:
        cached_max = self._draft.properties.get(f"highest {spec.name}")
        return None if cached_max is None else lit(int(cached_max)).cast("bigint")

    def _rebook_revenue(self) -> None:
        """Sync the revenue ledger, if it exists, with the facts written in this load."""
        fact_writes = self._written.get(FACT_ENCOUNTERS.name)
        if not fact_writes or ledger.POSTED_REVENUE.name not in self.star:
            return
        encounter_ids = KeySet.of(union_by_name(fact_writes), "encounter_id")
        has_postings = ledger.POSTED_ENCOUNTERS.name in self.star
        old = (
            self.star.rows_of(ledger.POSTED_ENCOUNTERS, encounter_ids)
            if has_postings
            else None
        )
        # Only multiple writes require reading the table to get each encounter's latest row.
        facts = (
            fact_writes[0]
            if len(fact_writes) == 1
            else self.star.rows_of(FACT_ENCOUNTERS, encounter_ids)
        )
        new = self.rewrite(
            ledger.POSTED_ENCOUNTERS, ledger.build_postings(self.star, facts)
        )
        self.accumulate(ledger.POSTED_REVENUE, ledger.compute_revenue_delta(old, new))

    def _finish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        df = conform_to_schema(
            df.withColumn(LOAD_TIMESTAMP.name, wall_clock(self.stamp)), spec.fields
        )
        return df.sortWithinPartitions(*spec.sort_by) if spec.sort_by else df

    def _noted(self, spec: TableSpec, written: DataFrame) -> DataFrame:
        """Record a write and start its constraint checks. Skip empty writes, which add no layer."""
        if (folders := self._draft.folders(spec.name)) != self._folders.get(spec.name):
            self._folders[spec.name] = folders
            self._written[spec.name].append(written)
            self._checks.append(self._submit(self._violations, spec, written))
        return written

    def _numbered(
        self, spec: TableSpec, written: DataFrame, is_batch: bool
    ) -> DataFrame:
        """Cache the maximum surrogate key after a batch so the next batch avoids a table scan."""
        property_key = f"highest {spec.name}"
        cached_max = self._draft.properties.pop(property_key, None)
        if spec.surrogate and is_batch:
            rows_to_scan = self.star[spec.name] if cached_max is None else written
            scanned_max = rows_to_scan.agg(F.max(spec.surrogate)).first()[0]
            self._draft.properties[property_key] = str(
                max(int(cached_max or 0), scanned_max or 0)
            )
        return written

    def _violations(self, spec: TableSpec, df: DataFrame) -> Counter[str]:
        violations = count_violations(df, spec, self.star, expect_none=True).collect()
        return Counter({f"{spec.name}.{rule}": count for rule, count in violations})


class Warehouse:
    """The warehouse at `location`, or by default an empty one in a new temporary directory."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.store = TableStore(spark, location)

    def star(self) -> StarSchema:
        """Return the latest committed snapshot of the tables. Later loads do not affect it."""
        snapshot = self.store.latest()
        return StarSchema(snapshot, _get_stored_rules(snapshot))

    @contextmanager
    def load(
        self, job: str, rules: BusinessRules | None = None
    ) -> Iterator[LoadTransaction]:
        """Begin a load using `rules` or the stored rules. It is rolled back unless published."""
        with self.store.draft() as txn, background_jobs(self.spark) as submit:
            yield LoadTransaction(txn, job, rules or _get_stored_rules(txn), submit)

    def loaded_through(self) -> datetime:
        """Return the source watermark of the latest full or incremental load."""
        watermark = self._last_logged("loaded_through", lit(True))
        if watermark is None:
            raise LookupError(f"{self.store.location.uri} has had no full load yet")
        return watermark

    def last_batch(self, job: str) -> int | None:
        """Return the id of the last micro-batch committed by a streaming job, if any."""
        return self._last_logged("batch_id", col("job") == job)

    def _last_logged(self, column: str, condition: Column) -> datetime | int | None:
        log = self.store.latest().get(LOAD_LOG.name)
        if log is None:
            return None
        log_entry = (
            log.filter(condition & isnotnull(column)).orderBy(desc("version")).first()
        )
        return log_entry[column] if log_entry else None


def _get_stored_rules(snapshot: Snapshot) -> BusinessRules:
    return (
        BusinessRules.from_properties(snapshot.properties)
        if snapshot.properties
        else DEFAULT_RULES
    )
