"""Test streaming Viterbi segmentation against SentencePiece and exhaustive search."""

from __future__ import annotations

import random
from itertools import cycle, islice
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_stored_rows
from tests.support import row_multiset
from wardstar.llm.queries import PIECE_MODEL, sentence_piece_ids
from wardstar.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from wardstar.llm.token_ids import tokenizer_file
from wardstar.llm.viterbi import Lattice


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(PIECE_MODEL)


def as_unigram(model_bytes, *, byte_fallback):
    """Convert a serialized model to unigram, with synthetic scores that sum exactly in float32."""
    model = ModelProto.FromString(model_bytes)
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    for piece in model.pieces:
        piece.score = -rng.randrange(32, 128) / 8
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    return model.SerializeToString()


@pytest.mark.parametrize("kind", ["bpe", "unigram", "unigram without bytes"])
def test_encode_and_decode_match_sentencepiece(model_path, kind):
    model_bytes = Path(model_path).read_bytes()
    rng = random.Random(1)
    if kind != "bpe":
        model_bytes = as_unigram(model_bytes, byte_fallback=kind == "unigram")
    fragments = [
        *"  \n-=.0aeé日𠮷▁",
        "the",
        "tion",
        "ing",
        "<s>",
        "--------",
        "aaaaaaa",
        " " * 9,
    ]
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(500)]
    codec = PieceCodec(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    actual = codec.encode(texts)
    expected = [reference.encode(text) for text in texts]
    assert actual.to_pylist() == expected
    assert codec.decode(actual) == [reference.decode(ids) for ids in expected]


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_segmentation(seed):
    rng = random.Random(seed)
    pieces = [
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randrange(2, 5))) for _ in range(8)),
    ]
    scores = {piece: -rng.uniform(1, 4) for piece in pieces}
    text = "".join(rng.choices("ab", k=20))

    def score_all_paths(suffix):
        matching_pieces = (piece for piece in scores if suffix.startswith(piece))
        return (
            [
                scores[p] + s
                for p in matching_pieces
                for s in score_all_paths(suffix[len(p) :])
            ]
            if suffix
            else [0]
        )

    path = list(Lattice(scores, is_bpe=False).segment(text))
    assert "".join(path) == text and sum(map(scores.get, path)) == pytest.approx(
        max(score_all_paths(text))
    )


def test_segments_infinite_word_with_bounded_lookahead(model_path):
    lattice, chars_read, chars_emitted = (
        PieceCodec(Path(model_path).read_bytes()).lattice,
        0,
        0,
    )

    def stream_chars():
        nonlocal chars_read
        for char in cycle("internationalisationsandothermatters"):
            chars_read += 1
            yield char

    for piece in islice(lattice.segment(stream_chars()), 2000):
        chars_emitted += len(piece)
        assert chars_read - chars_emitted <= 4 * lattice.longest


def test_encoding_round_trips_edge_cases(spark, odd_docs, model_path):
    encoded_df = encode_documents(odd_docs, model_path)
    assert row_multiset(encoded_df.select("lossless")) == {(True,): len(EDGE_CASE_ROWS)}
    assert row_multiset(decode_documents(encoded_df, model_path)) == row_multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        not encode_documents(documents(spark, [(1, "a▁b")]), model_path)
        .first()
        .lossless
    )


def test_decode_handles_edge_case_ids_and_empty_input(spark, no_docs, model_path):
    rows = [(1, None), (2, []), (3, [1, 2]), (4, [None, -1, 10**6]), (None, [258])]
    actual_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model_path
    )
    assert dict(actual_df.collect()) == {1: "", 2: "", 3: "", 4: " ⁇ " * 3, None: "�"}
    assert (
        decode_documents(encode_documents(no_docs, model_path), model_path).count() == 0
    )


def test_shared_corpus_matches_sentencepiece(spark, data_dir, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    expected = [
        (doc_id, reference.encode(text))
        for doc_id, text in read_stored_rows(data_dir / "sf0.001")
    ]
    actual_df = sentence_piece_ids(spark, str(data_dir / "sf0.001"))
    assert row_multiset(actual_df) == row_multiset(
        (doc_id, len(ids), ids, True) for doc_id, ids in expected
    )
