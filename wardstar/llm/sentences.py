"""Split a batch of texts into sentences and hash their words using vectorized operations.

A word is a lowercased run of letters, marks and digits. A sentence ends at a line break, at
terminal punctuation, or after `MAX_WORDS` words, so that unpunctuated text is still scored in
short segments. Text with no words produces no sentences.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from wardstar.llm.tasks import sizes_to_offsets, run_starts

MAX_WORDS = 64
SENTENCE_TERMINATORS = ".!?\n\r。！？"
# Prefix lengths used as features alongside the full word, to cover unseen inflections.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Characters processed per chunk. Working arrays use about 50 bytes per character.
CHUNK_CHARS = 2**20

_SPACE, _STOP = 0, 1
_HASH_BASE = 0x9E3779B97F4A7C15
_FIRST_IDEOGRAPHIC_PLANE = 0x20000


@dataclass(frozen=True)
class Sentences:
    """`text`, `start` and `end` have one entry per sentence; offsets are in code points."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    of_word: np.ndarray
    features: list[
        np.ndarray
    ]  # One array per feature type, each with one hash per word.


@cache
def _character_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:_FIRST_IDEOGRAPHIC_PLANE] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else _SPACE
        for char in map(chr, range(_FIRST_IDEOGRAPHIC_PLANE))
    ]
    table[[ord(char) for char in SENTENCE_TERMINATORS]] = _STOP
    return table


def _word_features(
    chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Compute polynomial hashes (modulo 2**64) of each word and its stems using prefix sums."""
    powers = np.full(len(chars), _HASH_BASE, np.uint64).cumprod()
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(chars * powers, out=sums[1:])
    # Multiplying by this factor makes the hash independent of the word's position.
    shift = powers[::-1][starts] * np.uint64(pow(_HASH_BASE, -len(chars), 2**64))
    start_sums = sums[starts]
    stems = [
        (sums[np.minimum(starts + n, ends)] - start_sums) * shift + n
        for n in STEM_LENGTHS
    ]
    return [(sums[ends] - start_sums) * shift, *stems]


def _words(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and end offsets, and whether it starts a sentence."""
    bounds = np.flatnonzero(np.diff(chars > _STOP, prepend=False, append=False))
    starts = bounds[::2].copy()
    ends = bounds[1::2].copy()
    follows_terminator = np.zeros(len(starts) + 1, bool)
    follows_terminator[np.searchsorted(starts, np.flatnonzero(chars == _STOP))] = True
    first_words = run_starts(np.cumsum(follows_terminator[:-1]))
    position = np.arange(len(starts)) - np.repeat(
        first_words, np.diff(first_words, append=len(starts))
    )
    return starts, ends, position % MAX_WORDS == 0


def split_sentences(
    texts: list[str], chunk_chars: int = CHUNK_CHARS
) -> Iterator[Sentences]:
    """Yield all sentences in order, one chunk at a time, to limit memory use on long texts."""
    joined = "\n".join([*texts, ""])
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    offset, window_size = 0, chunk_chars
    while offset < len(joined):
        code_points = np.frombuffer(
            joined[offset : offset + window_size].encode("utf-32-le"), "<u4"
        )
        chars = _character_table()[code_points]
        starts, ends, is_first = _words(chars)
        consumed = len(chars)
        if offset + consumed < len(joined) and len(starts):
            # The last sentence may be incomplete, so defer it to the next chunk.
            cutoff = np.flatnonzero(is_first)[-1]
            consumed = int(starts[cutoff])
            starts = starts[:cutoff]
            ends = ends[:cutoff]
            is_first = is_first[:cutoff]
        first_words = np.flatnonzero(is_first)
        last_words = np.flatnonzero(np.roll(is_first, -1))
        text_idx = (
            np.searchsorted(text_starts, offset + starts[first_words], "right") - 1
        )
        yield Sentences(
            text=text_idx,
            start=offset + starts[first_words] - text_starts[text_idx],
            end=offset + ends[last_words] - text_starts[text_idx],
            of_word=np.cumsum(is_first) - 1,
            features=_word_features(chars[:consumed], starts, ends),
        )
        offset = offset + consumed
        window_size = chunk_chars if consumed else 2 * window_size
