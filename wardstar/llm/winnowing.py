"""Document fingerprinting by winnowing (Schleimer, Wilkerson, Aiken 2003), using Spark built-ins.

A rolling hash is computed for every `k` consecutive words, and the minimum of every `window`
consecutive hashes is selected, taking the rightmost on ties. Two texts that share a passage of
`window + k - 1` words therefore share a selected hash positioned within that passage.

Text is lowercased and split on ASCII whitespace. A text of fewer than `k` words has one hash, and
fewer than `window` hashes form a single window. A null, empty or blank text has an empty
fingerprint. The cost is linear in the text length, and no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

GRAM_WORDS = 5
WINDOW = 8
# Spark copies an array on every append, which is too slow to do per word. Instead the hash is
# rolled over chunks of 2 ** STRETCH_BITS positions, with all chunks advancing in lockstep.
STRETCH_BITS = 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return transform(array(value), body)[0]


def _rotate_left(value: Column, n_bits: int) -> Column:
    return shiftleft(value, n_bits % 64).bitwiseOR(
        shiftrightunsigned(value, -n_bits % 64)
    )


def _word_hashes(text: Column) -> Column:
    words = array_remove(split(lower(text), r"[\x20\x09-\x0D]+"), "")
    return transform(words, lambda word: xxhash64(word))


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Return `(hash, rank)` for each k-gram, where `rank` is the bitwise NOT of its position.

    Uses a cyclic polynomial hash: rotate, XOR out the outgoing word, XOR in the incoming word.
    """
    last_pos = greatest(size(word_hashes) - k, lit(0))
    chunk_size = 2**STRETCH_BITS

    def hash_kgram(start: Column) -> Column:
        kgram = (coalesce(get(word_hashes, start + i), lit(0)) for i in range(k))
        terms = (
            _rotate_left(word_hash, k - 1 - i) for i, word_hash in enumerate(kgram)
        )
        return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

    def roll_hash(value: Column, pos: Column) -> Column:
        without_first = _rotate_left(value, 1).bitwiseXOR(
            _rotate_left(get(word_hashes, pos), k)
        )
        return without_first.bitwiseXOR(get(word_hashes, pos + k))

    def advance_chunks(hashes_by_step: Column, step: Column) -> Column:
        positions = sequence(step, last_pos + step, lit(chunk_size))
        return concat(
            hashes_by_step, array(zip_with(hashes_by_step[step], positions, roll_hash))
        )

    def flatten_by_position(hashes_by_step: Column) -> Column:
        def build_entry(pos: Column) -> Column:
            value = hashes_by_step[pos.bitwiseAND(chunk_size - 1)][
                shiftright(pos, STRETCH_BITS)
            ]
            return struct(value.alias("hash"), bitwise_not(pos).alias("rank"))

        return transform(sequence(lit(0), last_pos), build_entry)

    initial_hashes = transform(sequence(lit(0), last_pos, lit(chunk_size)), hash_kgram)
    steps = sequence(lit(0), lit(chunk_size - 2))
    return aggregate(steps, array(initial_hashes), advance_chunks, flatten_by_position)


def _min_with_offset(distance: int, entries: Column) -> Column:
    shifted = F.slice(entries, distance + 1, size(entries))
    return zip_with(entries, shifted, lambda a, b: least(a, b))


def _window_minima(entries: Column, window: int) -> Column:
    """Return the deduplicated sliding-window minima. On ties, the rightmost hash ranks lowest."""
    span = 1
    while span < window:
        distance = min(span, window - span)
        entries = _let(entries, partial(_min_with_offset, distance))
        span += distance

    def deduplicate(minima: Column) -> Column:
        full_windows = F.slice(minima, 1, greatest(size(minima) - window + 1, lit(1)))
        return F.filter(
            full_windows, lambda m, i: ~get(minima, i - 1)["rank"].eqNullSafe(m["rank"])
        )

    def decode_position(entry: Column) -> Column:
        return struct(
            bitwise_not(entry["rank"]).alias("position"), entry["hash"].alias("hash")
        )

    return transform(_let(entries, deduplicate), decode_position)


def winnow(text: Column, k: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """Return the fingerprint as an array of `(position, hash)`, sorted by 0-based word position."""
    if k < 1 or window < 1:
        raise ValueError("k and the window must be at least 1")

    def build_fingerprint(word_hashes: Column) -> Column:
        minima = _window_minima(_rolling_hashes(word_hashes, k), window)
        return when(size(word_hashes) > 0, minima).otherwise(array())

    return _let(_word_hashes(text), build_fingerprint)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return when(size(left) + size(right) == 0, 1.0).otherwise(
        intersection_size / union_size
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated `position:hash` pairs with hexadecimal hashes."""
    entries = transform(
        fingerprint, lambda e: concat_ws(":", e["position"], F.hex(e["hash"]))
    )
    return array_join(entries, ",")


def build_fingerprint_index(
    docs: DataFrame, k: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Build a passage lookup index with one `(doc_id, position, hash)` row per selected hash.

    Rows of `docs` are indexed independently, including those with null or duplicate ids.
    """
    fingerprints = docs.select(
        "doc_id", winnow(col("text").cast("string"), k, window).alias("entries")
    )
    # Plain `inline` would make Spark recompute each fingerprint to filter out the empty ones.
    return fingerprints.select("doc_id", inline_outer("entries")).filter(
        "hash IS NOT NULL"
    )
