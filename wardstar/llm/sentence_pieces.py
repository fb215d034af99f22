"""Encode and decode documents with a unigram or BPE SentencePiece model.

The model file defines the vocabulary and normalization; `viterbi.Lattice` handles segmentation.
Out-of-vocabulary characters fall back to UTF-8 bytes if the model has byte pieces, and otherwise to
the unknown token id. As in every SentencePiece model, a literal U+2581 decodes to a space.

Rows are processed independently with no shuffle, including rows with null or duplicate ids. Null or
empty text encodes to no tokens, and null or empty `ids` decode to an empty string. Empty input
returns no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from wardstar.llm.corpus import document_id, sanitized_text
from wardstar.llm.tasks import (
    Batches,
    rebatch_by_text_size,
    split_ranges_by_size,
    from_binary,
    map_batches,
    sizes_to_offsets,
    to_binary,
)
from wardstar.llm.token_ids import broadcast_vocabulary
from wardstar.llm.viterbi import Lattice

BATCH_BYTES = 2**20
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32
SPACE = "▁"

_WORD_PATTERN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_PieceType = ModelProto.SentencePiece


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(4, "little")


class PieceCodec:
    """Encoder and decoder for a SentencePiece model.

    If no piece crosses a word boundary, all lattice paths converge at the start of each word. The
    search then runs per word, and results for short words are cached.
    """

    def __init__(self, definition: bytes) -> None:
        model = ModelProto.FromString(definition)
        model_type = model.trainer_spec.model_type
        if model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("only unigram and BPE models are supported")
        if any(
            piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for piece in model.pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        processor = SentencePieceProcessor(model_proto=definition)
        self._normalize = processor.normalize
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._unknown = _pack_token_id(processor.unk_id())
        self._ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for token_id, entry in enumerate(model.pieces):
            surface = b""
            if entry.type == _PieceType.NORMAL:
                self._ids[entry.piece], scores[entry.piece] = (
                    _pack_token_id(token_id),
                    entry.score,
                )
                surface = entry.piece.encode()
            elif entry.type == _PieceType.BYTE:
                surface = bytes([int(entry.piece[1:-1], 16)])
                self._byte_ids[surface[0]] = _pack_token_id(token_id)
            elif entry.type == _PieceType.UNKNOWN:
                surface = model.trainer_spec.unk_surface.encode()
            surfaces.append(surface)
        self._surfaces = pa.array(
            [*surfaces, model.trainer_spec.unk_surface.encode()], pa.binary()
        )
        self._words_are_apart = not any(
            SPACE in piece.lstrip(SPACE) for piece in scores
        )
        self._known: dict[str, bytes] = {}
        self.lattice = Lattice(scores, is_bpe=model_type == TrainerSpec.BPE)

    def _fallback(self, char: str) -> bytes:
        if not self._byte_ids:
            return self._unknown
        return b"".join(self._byte_ids[byte] for byte in char.encode())

    def _search(self, text: str) -> bytes:
        pieces = self.lattice.segment(text)
        ids = [self._ids.get(piece) or self._fallback(piece) for piece in pieces]
        if not self._byte_ids:
            # Collapse consecutive unknown characters into a single unknown token.
            ids = [
                token if token == self._unknown else b"".join(run)
                for token, run in groupby(ids)
            ]
        packed = b"".join(ids)
        if len(text) <= MAX_CACHED_WORD_LENGTH:
            self._known[text] = packed
        return packed

    def _encode_text(self, text: str) -> bytes:
        normalized = self._normalize(text)
        if not self._words_are_apart:
            return self._search(normalized)
        get_cached, search = self._known.get, self._search
        return b"".join(
            [
                get_cached(word) or search(word)
                for word in _WORD_PATTERN.findall(normalized)
            ]
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        ids, offsets = from_binary(
            pa.array(map(self._encode_text, texts), pa.binary()), "<i4"
        )
        # Frequent words tend to be cached first, so evict the newest entries.
        for _ in range(len(self._known) - MAX_CACHED_WORDS):
            self._known.popitem()
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode token ids to text, skipping control tokens.

        Null or out-of-range ids decode as the unknown token, and invalid UTF-8 becomes U+FFFD.
        """
        oov_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(oov_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids < 0) | (ids > oov_id), oov_id, ids)
        )
        content, byte_offsets = from_binary(surfaces, "u1")
        row_offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        prefix = SPACE if self._adds_space else ""
        texts = to_binary(content, byte_offsets[row_offsets]).to_pylist()
        return [
            t.decode(errors="replace").removeprefix(prefix).replace(SPACE, " ")
            for t in texts
        ]


@lru_cache(maxsize=1)
def codec_for(definition: bytes) -> PieceCodec:
    """Return the worker's cached codec, so its word cache is reused across tasks."""
    return PieceCodec(definition)


def _encode_partition(model: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    codec = codec_for(model.value)
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        texts = batch["text"].to_pylist()
        ids = codec.encode(texts)
        lossless = [text == decoded for text, decoded in zip(texts, codec.decode(ids))]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
        )


def _decode_partition(model: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    codec = codec_for(model.value)
    for batch in batches:
        sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(sizes, BATCH_BYTES):
            texts = codec.decode(batch["ids"][start:end])
            yield pa.record_batch({"doc_id": batch["doc_id"][start:end], "text": texts})


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, token `ids` and `lossless` (whether the ids decode to the exact text)."""
    encode_fn = partial(
        _encode_partition, broadcast_vocabulary(docs.sparkSession, model_path)
    )
    schema = "doc_id long, ids array<int>, lossless boolean"
    return map_batches(docs.select(document_id(), sanitized_text()), encode_fn, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token `ids` and return `doc_id` and `text`."""
    decode_fn = partial(
        _decode_partition, broadcast_vocabulary(encoded.sparkSession, model_path)
    )
    tokens = encoded.select(document_id(), col("ids").cast("array<long>"))
    return map_batches(tokens, decode_fn, "doc_id long, text string")
