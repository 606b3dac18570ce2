"""Tests for token files, using per-document tokenization as the reference."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from gradelake.llm import token_files, tokenizing
from gradelake.llm.token_files import read_token_files, write_token_files
from gradelake.llm.tokenizing import Encoder, load_tokenizer
from tests.llm.support import (
    with_clashing_columns,
    documents,
    random_text,
    documents_with_ids,
)


def encode_text(tokenizer_path, text: str | None, eos_id: int = 2) -> list[int]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def stored(token_dir) -> list[tuple]:
    """Return ``(doc_id, ids)`` in file order, asserting that the documents are contiguous."""
    rows = sorted(read_token_files(token_dir).collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.mark.parametrize("memory", [0, tokenizing.MAX_REMEMBERED_BYTES])
def test_per_word_encoding_matches_full_text_encoding(
    word_tokenizer, monkeypatch, memory
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", memory)
    rng = random.Random(1)
    fragments = [
        *" \t\n\r\x0b\x0c\x00\x1c\x85\xa0́　aeΣİ'12.,😀漢",
        "'s",
        "<|endoftext|>",
        "the",
    ]
    reference_tokenizer = Tokenizer.from_file(str(word_tokenizer))
    encoder = Encoder(load_tokenizer(word_tokenizer, 2, by_word=True))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(1000)
        ]
        expected = [
            [*encoding.ids, 2]
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_shards_are_sorted_by_id_and_can_be_memory_mapped(
    spark, folder, tmp_path, word_tokenizer
):
    rows = [(doc_id**3, random_text(doc_id, 20)) for doc_id in range(-50, 50)]
    tokenizer = load_tokenizer(word_tokenizer, 2, by_word=True)
    write_token_files(
        documents_with_ids(spark, rows).repartition(3), folder / "out", tokenizer, 3000
    )
    reference_tokenizer = Tokenizer.from_file(str(word_tokenizer))
    expected = [
        (doc_id, [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert stored(folder / "out") == expected

    manifest = json.loads((tmp_path / "out/manifest.json").read_text())
    assert manifest["dtype"] == "<u2" and len(manifest["shards"]) > 3
    shard = tmp_path / "out" / manifest["shards"][-1]["name"]
    offsets = np.memmap(f"{shard}.offsets", "<u8", "r")
    assert (
        np.memmap(f"{shard}.tokens", "<u2", "r")[offsets[-2] :].tolist()
        == expected[-1][1]
    )


def test_writes_all_edge_case_rows(spark, folder, word_tokenizer):
    rows = [
        (None, "no id"),
        (1, None),
        (2, " "),
        (3, random_text(1, 100_000)),
        *[(4, "again")] * 2,
    ]
    tokenizer = load_tokenizer(word_tokenizer, 2, by_word=True)
    write_token_files(
        with_clashing_columns(documents_with_ids(spark, rows[::-1])),
        folder / "odd name",
        tokenizer,
    )
    assert stored(folder / "odd name") == [
        (doc_id, encode_text(word_tokenizer, text)) for doc_id, text in rows
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark), folder / "odd name", tokenizer)


def test_supports_whitespace_preserving_tokenizer_and_ids_over_16_bits(
    spark, folder, word_tokenizer
):
    path = word_tokenizer.with_name("byte_bpe_50k.json")
    text = "Two  spaces\n"
    with pytest.raises(ValueError, match="encodes white space"):
        load_tokenizer(path, 70_000, by_word=True)
    write_token_files(
        documents(spark, text), folder / "out", load_tokenizer(path, 70_000)
    )
    assert stored(folder / "out") == [(0, encode_text(path, text, 70_000))]


def test_ignores_files_from_failed_task_attempts(
    spark, folder, tmp_path, word_tokenizer, monkeypatch
):
    write_shard = token_files._write_shard

    def fail_once(*args):
        summaries = list(write_shard(*args))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost after writing")
        return iter(summaries)

    monkeypatch.setattr(token_files, "_write_shard", fail_once)
    write_token_files(
        documents(spark, "text"), folder / "out", load_tokenizer(word_tokenizer, 2)
    )
    assert len(list((tmp_path / "out").glob("*.tokens"))) == 2
    assert stored(folder / "out") == [(0, encode_text(word_tokenizer, "text"))]
