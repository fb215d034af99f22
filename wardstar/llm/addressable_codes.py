"""Directly addressable codes (Brisaboa, Ladra, Navarro 2013) for unsigned 32-bit integers.

Level 0 stores the low-order bits of every value. A continuation bitmap flags the values with more
bits, and the next level stores the next chunk of only those values. A value's index in that level
is its rank (the number of set bits before its own), which a rank directory provides in constant
time. Random access thus takes a few memory reads per level, without decoding adjacent values.

An encoded sequence consists of the arrays `widths` and `length` and, for each level `i`:

- `chunks{i}`: the chunks of this level, `widths[i]` bits each, packed least significant bit first.
- `more{i}`: the continuation bitmap in 64-bit words. The last level has none.
- `ranks{i}`, `subranks{i}`: the number of set bits before each group of words, and before each word
  within its group.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

WORDS_PER_GROUP = 4
# Per-value overhead: one continuation bit plus the amortized size of the rank directory.
_OVERHEAD_BITS = 1 + 8 / 64 + 32 / (64 * WORDS_PER_GROUP)


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize size, using dynamic programming over bit positions."""
    bits = max(int(values.max(initial=0)).bit_length(), 1)
    level_sizes = [
        len(values),
        *(np.count_nonzero(values >= 1 << low) for low in range(1, bits)),
    ]
    best = {bits: (0.0, [])}
    for low in reversed(range(bits)):
        best[low] = min(
            (
                cost + level_sizes[low] * (end - low + _OVERHEAD_BITS * (end < bits)),
                [end - low, *widths],
            )
            for end, (cost, widths) in best.items()
        )
    return best[0][1]


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack every eight chunks into `width` bytes, padding the end to allow full-word reads."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    packed = np.zeros((width, len(groups)), np.uint8)
    for chunk_index in range(8):
        first_byte, shift = divmod(chunk_index * width, 8)
        shifted = groups[:, chunk_index].astype(np.uint64) << shift
        for byte in range((shift + width + 7) // 8):
            packed[first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return np.pad(packed.T.ravel(), (0, 8))


def _build_rank_bitmap(level: int, flags: np.ndarray) -> dict[str, np.ndarray]:
    group_bits = 64 * WORDS_PER_GROUP
    padded = np.pad(flags, (0, group_bits - len(flags) % group_bits))
    words = np.packbits(padded, bitorder="little").view("<u8")
    popcounts = np.bitwise_count(words)
    ranks = (np.cumsum(popcounts) - popcounts).reshape(-1, WORDS_PER_GROUP)
    return {
        f"more{level}": words,
        f"ranks{level}": ranks[:, 0].astype(np.uint32),
        f"subranks{level}": (ranks - ranks[:, :1]).astype(np.uint8).ravel(),
    }


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Encode `values` and return the named arrays. Requires fewer than 2**32 values."""
    widths = optimal_chunk_widths(values)
    arrays = {"widths": np.array(widths, np.uint8), "length": np.array([len(values)])}
    for level, width in enumerate(widths):
        arrays[f"chunks{level}"] = _pack_chunks(values & (1 << width) - 1, width)
        if level + 1 < len(widths):
            has_more = values >= 1 << width
            arrays |= _build_rank_bitmap(level, has_more)
            values = values.compress(has_more) >> width
    return arrays


class AddressableCode:
    """Random-access reader over encoded arrays, which may be memory-mapped."""

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._arrays = arrays
        self._widths = arrays["widths"].tolist()

    def __len__(self) -> int:
        return int(self._arrays["length"][0])

    def _chunks(self, level: int, positions: np.ndarray) -> np.ndarray:
        packed = self._arrays[f"chunks{level}"]
        width = self._widths[level]
        word_at_byte = np.ndarray(len(packed) - 7, "<i8", packed, strides=(1,))
        offsets = positions * width
        return (word_at_byte[offsets >> 3] >> (offsets & 7) & (1 << width) - 1).astype(
            np.uint32
        )

    def _values(self, level: int, positions: np.ndarray) -> np.ndarray:
        values = self._chunks(level, positions)
        if level + 1 < len(self._widths):
            word_index = positions >> 6
            # Shift each value's continuation bit into the sign bit, with preceding bits below it.
            flags = self._arrays[f"more{level}"].view("<i8")[word_index] << (
                ~positions & 63
            )
            continued = np.flatnonzero(flags < 0)
            word_index = word_index[continued]
            flags = flags[continued]
            rank = self._arrays[f"ranks{level}"][word_index // WORDS_PER_GROUP].astype(
                np.int64
            )
            rank += self._arrays[f"subranks{level}"][word_index]
            rank += np.bitwise_count(flags.view(np.uint64)) - 1
            values[continued] |= self._values(level + 1, rank) << self._widths[level]
        return values

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`, which need not be sorted."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError("position outside the code")
        return self._values(0, positions.astype(np.int64, copy=False))
