"""Check token ids against the tokenizers library, and round-trip addressable codes and files."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests import support
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    unpack_ids,
)
from wardstar.llm.addressable_codes import AddressableCode, encode
from wardstar.llm.queries import END_ID, WORD_TOKENIZER, token_file_contents
from wardstar.llm.token_files import read_token_files, lookup_tokens, write_token_files
from wardstar.llm.token_ids import Encoder, tokenizer_file


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    path, rng = tokenizer_file(name), random.Random(0)
    parts = [*" \n\t\x0b\x1c\x85\xa0'sStJΣİ1.😀́̌", "<|endoftext|>", "the", "'ll"]
    texts = ["".join(rng.choices(parts, k=n % 40)) for n in range(600)]
    encoder = Encoder(Path(path).read_bytes())
    tokenizer = Tokenizer.from_file(path)
    for start, end in [(0, 1), (0, 400), (200, 600)]:
        ids, offsets = encoder.encode(pa.array(texts)[start:end], END_ID)
        expected = [
            [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
            for t in texts[start:end]
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.sampled_from([1, 63, 64, 256, 700])),
        max_size=5,
    )
)
def test_random_access_returns_original_values(runs):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, count) for bits, count in runs]
    values = rng.permutation(np.concatenate([[], *parts])).astype(np.uint32)
    code = AddressableCode(encode(values))
    positions = rng.permutation(len(values))
    assert code.take(positions).tolist() == values[positions].tolist()
    with pytest.raises(IndexError):
        code.take(np.array([len(values)]))


def test_small_values_compress_and_reads_are_independent_of_other_values():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 100_000), 2**20).astype(
        np.uint32
    )
    arrays = encode(values)
    assert len(arrays["widths"]) > 2 and sum(
        a.nbytes for a in arrays.values()
    ) < 1.2 * len(values)
    positions = np.flatnonzero(values > 5000)[-1:]
    for level in range(len(arrays["widths"])):
        arrays[f"chunks{level}"][:-100] = 0
    assert AddressableCode(arrays).take(positions) == values[positions]


def expected_token_layout(rows, library_ids):
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    ):
        ids = library_ids(text)
        yield doc_id, start, len(ids), ids
        start += len(ids)


def test_edge_case_rows_round_trip_across_many_files(
    spark, word_tokenizer, library_ids, tmp_path
):
    rows = EDGE_CASE_ROWS + [
        (n * 7919 % 1000 + 20, generate_text(n, n)) for n in range(120)
    ]
    docs_df = documents(spark, rows)
    output_dir = str(tmp_path / "token files")
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_files(docs_df, output_dir, word_tokenizer, END_ID, file_tokens=600)
    assert len(list(tmp_path.rglob("*.dac"))) > 16
    expected = list(expected_token_layout(rows, library_ids))
    actual = (
        (*row[:3], unpack_ids(row.ids))
        for row in read_token_files(spark, output_dir).collect()
    )
    assert support.row_multiset(actual) == support.row_multiset(expected)

    stream = [token for *_, ids in expected for token in ids]
    positions = [0, len(stream) - 1, *random.Random(0).sample(range(len(stream)), 500)]
    positions_df = spark.createDataFrame(
        zip([*positions, -1, None, len(stream)]), "position long"
    )
    assert dict(lookup_tokens(positions_df, output_dir).collect()) == {
        pos: stream[pos] for pos in positions
    }
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, word_tokenizer, END_ID)


def test_token_files_match_reference_on_shared_corpus(spark, data_dir, library_ids):
    layout = expected_token_layout(read_stored_rows(data_dir / "sf0.001"), library_ids)
    expected = (
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in layout
    )
    actual_df = token_file_contents(spark, str(data_dir / "sf0.001"))
    assert support.row_multiset(actual_df) == support.row_multiset(expected)


def test_no_documents(spark, no_docs, word_tokenizer, tmp_path):
    write_token_files(no_docs, str(tmp_path), word_tokenizer, END_ID)
    assert read_token_files(spark, str(tmp_path)).count() == 0
