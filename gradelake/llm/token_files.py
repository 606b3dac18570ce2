"""Read and write token ids as flat binary files that a trainer can memory-map.

A corpus is a folder of shards in ascending ``doc_id`` order. All numbers are little-endian::

    manifest.json    the token dtype, and each shard's name, counts and base offset in the corpus
    <shard>.tokens   concatenated token ids, as unsigned 16- or 32-bit integers
    <shard>.offsets  each document's start offset in the shard, plus the final end offset; 64-bit
    <shard>.ids      document ids, as signed 64-bit integers

Tasks write their shards independently. Base offsets are the prefix sums of the shard sizes, so rows
are never sorted or numbered on a single node. Each task attempt writes under a unique name, and the
manifest, written last, lists only the successful attempts.

Executors open the files with ``pyarrow.fs``, so the folder must be accessible through it.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.llm.corpus import STEP_SETTINGS
from gradelake.llm.packed_text import limit_arrow_batch_size, iter_chunks, pack_texts
from gradelake.llm.tokenizing import Encoder, TokenizerFile
from gradelake.llm.words import text_or_empty
from gradelake.session import session_settings
from gradelake.sources.literals import literal_frame
from gradelake.sources.paths import SharedPath

MANIFEST = "manifest.json"
SHARD_FILE_TYPES = ("tokens", "offsets", "ids")
# Represents a null document id in the files.
NULL_ID_SENTINEL = -(2**63)

# Write at least one shard per core, as long as each shard still gets this much text.
MIN_SHARD_BYTES = 1 << 20
MAX_SHARD_BYTES = 256 << 20
ENCODE_BYTES = 2 << 20
READ_TOKENS = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: SharedPath,
    tokenizer: TokenizerFile,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> None:
    """Tokenize every row and write the shards to ``folder``, which must not already exist.

    Each document ends with the tokenizer's end id; a null or empty text produces only that id.
    Rows with duplicate ids are all kept, in deterministic order, and null ids sort first.
    """
    if folder.exists():
        raise FileExistsError(f"{folder} exists already")
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias(
            "doc_id"
        ),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    total_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_shards = min(
        documents.sparkSession.sparkContext.defaultParallelism,
        total_bytes // MIN_SHARD_BYTES,
    )
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]

    folder.make_folder()
    limit_arrow_batch_size(documents.sparkSession)
    shard_stats = (
        rows.repartitionByRange(
            max(math.ceil(total_bytes / max_shard_bytes), min_shards, 1), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_shard, folder.uri, tokenizer),
            "partition int, name string, documents bigint, tokens bigint",
        )
    )
    with session_settings(documents.sparkSession, STEP_SETTINGS):
        summaries = sorted(shard_stats.collect())
    shards, base_offset = [], 0
    for _, name, n_docs, n_tokens in summaries:
        shards.append(
            {"name": name, "documents": n_docs, "tokens": n_tokens, "base": base_offset}
        )
        base_offset += n_tokens
    manifest = {"dtype": tokenizer.dtype, "end_id": tokenizer.end_id, "shards": shards}
    (folder / MANIFEST).write_text(json.dumps(manifest, indent=1))


def read_token_files(folder: SharedPath) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for each document, using one task per shard.

    ``start`` is the document's token offset in the corpus. ``ids`` holds its token ids as
    unsigned 32-bit little-endian integers, regardless of the dtype on disk.
    """
    manifest = json.loads((folder / MANIFEST).read_text())
    entries = [
        (index, shard["name"], shard["base"])
        for index, shard in enumerate(manifest["shards"])
    ]
    return (
        literal_frame(folder.spark, entries, "number int, name string, base bigint")
        .repartitionById(max(len(entries), 1), "number")
        .mapInArrow(
            partial(_read_shards, folder.uri, manifest["dtype"]),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )
    )


def _write_shard(
    uri: str, tokenizer: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"shard-{partition_id:06}-{uuid.uuid4().hex[:12]}"
    filesystem, folder = fs.FileSystem.from_uri(uri)
    encoder = Encoder(tokenizer)
    n_docs = 0
    n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, id_file = (
            stack.enter_context(filesystem.open_output_stream(f"{folder}/{name}.{ext}"))
            for ext in SHARD_FILE_TYPES
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in iter_chunks(chain([first_batch], batches), ENCODE_BYTES):
            token_ids, counts = encoder.encode(batch["text"])
            token_file.write(token_ids)
            offset_file.write((n_tokens + np.cumsum(counts)).astype("<u8"))
            id_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
    summary = {"name": [name], "documents": [n_docs], "tokens": [n_tokens]}
    yield pa.record_batch(
        {"partition": pa.array([partition_id], pa.int32()), **summary}
    )


def _read_shards(
    uri: str, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with ExitStack() as stack:
            token_file, offset_file, id_file = (
                stack.enter_context(open_file(f"{folder}/{shard['name']}.{ext}"))
                for ext in SHARD_FILE_TYPES
            )
            offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
            doc_ids = np.frombuffer(id_file.read_buffer(), "<i8")
            split_points = np.flatnonzero(np.diff(offsets[:-1] // READ_TOKENS)) + 1
            for start, end in zip(
                [0, *split_points], [*split_points, len(doc_ids)], strict=True
            ):
                bounds, batch_doc_ids = offsets[start : end + 1], doc_ids[start:end]
                buffer = token_file.read_buffer(
                    (bounds[-1] - bounds[0]) * np.dtype(dtype).itemsize
                )
                tokens = np.frombuffer(buffer, dtype, bounds[-1] - bounds[0]).astype(
                    "<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            batch_doc_ids, mask=batch_doc_ids == NULL_ID_SENTINEL
                        ),
                        "start": shard["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": pack_texts(tokens, (bounds - bounds[0]) * 4).cast(
                            pa.binary()
                        ),
                    }
                )
