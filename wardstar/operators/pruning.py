"""Look up a small set of keys in a large table without a full scan.

A semi-join alone avoids the shuffle but not the scan. A `KeySet` adds two literal predicates for
pushdown: its hash buckets, to prune tables partitioned by bucket, and its key ranges, to skip
data in files sorted by key.

Joining on too many keys to broadcast would shuffle the whole table. A bitmap filter of bounded
size is broadcast instead, and only the rows that pass it go to the exact join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    zeroifnull,
)

from wardstar.operators.joins import is_small
from wardstar.operators.keys import shard_of

# A table's bucket count must be a divisor of this.
MAX_BUCKETS = 4096
MAX_SPANS = 16
# Prime sizes avoid collisions between ids with a common stride. A bitmap is about a million words.
SIEVE_BITS = 2**26 - 5
SECOND_SIEVE_BITS = 2**26 - 27


def bucket_of(column: str, num_buckets: int) -> Column:
    """Return the bucket, hashed like the surrogate key shuffle so each task touches few buckets."""
    return pmod(F.hash(shard_of([column])), lit(num_buckets))


def _split_by_candidate_keys(
    df: DataFrame, keys: DataFrame, column: str, num_bits: int
) -> list[DataFrame]:
    """Split `df` into rows that may match `keys` on `column` and rows that definitely do not."""
    index = f"pmod({column}, {num_bits})"
    word = expr(f"{index} DIV 64")
    mask = expr(f"shiftleft(1L, int({index} % 64))")
    bitmap = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    joined = df.withColumn("_word", word).join(broadcast(bitmap), "_word", "left")
    is_candidate = zeroifnull(col("_bits").bitwiseAND(mask)) != 0
    return [
        joined.filter(cond).select(*df.columns)
        for cond in (is_candidate, ~is_candidate)
    ]


def exclude_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Anti join on an id column, shuffling mostly ids rather than full rows."""
    if is_small(keys) or is_small(df):
        return df.join(keys, column, "left_anti")
    candidates, unmatched = _split_by_candidate_keys(df, keys, column, SIEVE_BITS)
    # These ids only collide with a key in the bitmap, so their rows must be kept.
    false_positives = candidates.select(column).join(keys, column, "left_anti")
    to_verify, _ = _split_by_candidate_keys(
        candidates, false_positives, column, SECOND_SIEVE_BITS
    )
    return to_verify.join(keys, column, "left_anti").unionByName(unmatched)


@dataclass(frozen=True)
class KeySet:
    """The non-null values of an id column, with a fixed-size summary used for pruning."""

    keys: DataFrame
    spans: list[tuple[int, int]]
    finest_buckets: set[int]

    @classmethod
    def of(cls, batch_df: DataFrame, column: str, *, is_unique: bool = True) -> KeySet:
        """Build a key set. `batch_df` is read now and on every lookup, so store or stage it first.

        Unless `is_unique` is set, keys are deduplicated so that a hot key cannot overload a task.
        """
        keys = batch_df.select(col(column).cast("bigint").alias("key")).dropna()
        keys = keys if is_unique else keys.distinct()
        by_span = keys.withColumn("bucket", bucket_of("key", MAX_BUCKETS)).groupBy(
            col("bucket") % MAX_SPANS
        )
        stats = by_span.agg(F.min("key"), F.max("key"), collect_set("bucket")).collect()
        spans = [(min_key, max_key) for _, min_key, max_key, _ in stats]
        return cls(keys, spans, {bucket for *_, buckets in stats for bucket in buckets})

    def __bool__(self) -> bool:
        return bool(self.spans)

    def buckets(self, count: int) -> list[int]:
        return sorted({bucket % count for bucket in self.finest_buckets})

    def candidates(self, df: DataFrame, column: str) -> DataFrame:
        """Pre-filter `df` by key without shuffling it. The result may include false positives."""
        if not self or is_small(self.keys) or is_small(df):
            return df
        return _split_by_candidate_keys(df, self.keys.toDF(column), column, SIEVE_BITS)[
            0
        ]

    def select(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` is in the key set."""
        return self.confirm(self.candidates(df, column), column)

    def confirm(self, df: DataFrame, column: str) -> DataFrame:
        """Return the exact key matches among rows already pre-filtered by `candidates`."""
        in_range = " OR ".join(
            f"{column} BETWEEN {low}L AND {high}L" for low, high in self.spans
        )
        matching = df.filter(in_range or "false").join(
            self.keys.toDF(column), column, "left_semi"
        )
        return matching.select(*df.columns)
