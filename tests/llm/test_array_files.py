"""Tests for array files on mounted and remote file systems, and orphan files from task retries."""

from __future__ import annotations

import numpy as np
import pytest
from pyarrow import fs

from tests.support import row_multiset
from wardstar.llm import array_files
from wardstar.llm.array_files import open_arrays, write_arrays
from wardstar.llm.queries import END_ID
from wardstar.llm.token_files import read_token_files, write_token_files


@pytest.mark.parametrize("is_remote", [False, True])
@pytest.mark.parametrize("reused", [False, True])
def test_only_reused_remote_files_are_cached_locally(
    tmp_path_factory, monkeypatch, is_remote, reused
):
    storage_dir = tmp_path_factory.mktemp("store")
    executor_dir = tmp_path_factory.mktemp("executor")
    monkeypatch.setattr(
        array_files.SparkFiles, "getRootDirectory", lambda: str(executor_dir)
    )
    if is_remote:
        remote_fs = fs.SubTreeFileSystem(str(storage_dir), fs.LocalFileSystem())
        monkeypatch.setattr(
            array_files, "_resolve", lambda directory, filename: (remote_fs, filename)
        )
    arrays = {
        "keys": np.array([1, 2**64 - 1], np.uint64),
        "none": np.array([], np.uint8),
    }
    filename = write_arrays(storage_dir.as_uri(), "test", arrays)
    for _ in range(2):
        np.testing.assert_equal(
            open_arrays(storage_dir.as_uri(), filename, reused=reused), arrays
        )
    assert [path.name for path in executor_dir.iterdir()] == [filename] * (
        is_remote and reused
    )


def test_ignores_orphan_files_from_task_retries(
    spark, odd_docs, word_tokenizer, tmp_path
):
    write_token_files(odd_docs, str(tmp_path), word_tokenizer, END_ID)
    expected = row_multiset(read_token_files(spark, str(tmp_path)))
    token_file = next(tmp_path.rglob("*.dac"))
    # Simulate a duplicate file from a retried task and a truncated file from a failed one.
    token_file.with_stem("repeated").write_bytes(token_file.read_bytes())
    token_file.with_stem("lost").write_bytes(token_file.read_bytes()[:100])
    assert row_multiset(read_token_files(spark, str(tmp_path))) == expected
