"""Encode batches of texts as token ids using a `tokenizers` file."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardstar.llm.tasks import from_binary, sizes_to_offsets, to_binary

# The dtype of token ids in the binary columns that the operators return.
ID_TYPE = "<u4"
BATCH_BYTES = 6 * 2**20
CACHE_BYTES = 2**26
WORDS_PER_CALL = 128

# A tokenizer is assumed to drop whitespace if this text gets the same ids whole and word by word.
_PROBE_TEXT = " It's  of the\tU.S. ,\n12 3\r\n\v\fné ́e 語 - a "


def tokenizer_file(name: str) -> str:
    """Return the path to `name` in the directory set by the `TOKENIZER_DIR` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class Encoder:
    """Produces the same ids as `tokenizers`, without special tokens, truncation or padding.

    Most words in a corpus are repeats. If the tokenizer drops the whitespace between words, each
    distinct word is encoded once and cached. Otherwise texts are encoded whole.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        encoded_by_word = b"".join(self._encode_words(_PROBE_TEXT.split()).to_pylist())
        self._drops_white_space = encoded_by_word == self._encode_text(_PROBE_TEXT)

    def _encode_text(self, text: str) -> bytes:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary(np.array(encoding.ids, ID_TYPE), offsets)

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        # It is cheaper to hash the batch's few words and probe with the cache than the reverse.
        matches = pc.index_in(self._words, distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        uncached = distinct_words.take(misses)
        chunks = np.array_split(
            uncached.to_numpy(zero_copy_only=False), len(uncached) // WORDS_PER_CALL + 1
        )
        encoded = (self._encode_words(words.tolist()) for words in chunks)
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        self._words = pa.concat_arrays([self._words, uncached])
        return cache_idx

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        cache_idx = self._remember(words.dictionary)
        ids, offsets = from_binary(
            self._word_ids.take(cache_idx).take(words.indices), ID_TYPE
        )
        if self._words.nbytes + self._word_ids.nbytes > CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            midpoint = len(self._words) // 2
            self._words, self._word_ids = (
                self._words[:midpoint],
                self._word_ids[:midpoint],
            )
        return ids, offsets[word_lists.offsets.to_numpy()]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending `end_id` to each. Return the ids and text offsets."""
        if self._drops_white_space:
            ids, offsets = self._encode_by_word(texts)
        else:
            encoded = pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())
            ids, offsets = from_binary(encoded, ID_TYPE)
        return np.insert(ids, offsets[1:], end_id), sizes_to_offsets(
            np.diff(offsets) + 1
        )


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> Encoder:
    """Return the per-worker encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


def narrowest_id_type(definition: bytes, end_id: int) -> str:
    max_id = max(end_id, *Tokenizer.from_buffer(definition).get_vocab().values())
    return "<u2" if max_id < 2**16 else ID_TYPE
