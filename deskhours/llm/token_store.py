"""Storage for a corpus as a single stream of token ids, split across random-access files.

A store is a directory of token files (see ``addressable_codes``) plus a Parquet ``manifest`` table
that records each file's offset in the stream. Every task attempt writes uniquely named files, and
Spark commits the manifest rows of only one attempt, so files orphaned by a lost executor are never
read.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskhours.llm.addressable_codes import TokenFile
from deskhours.llm.documents import make_batch_builder, split_batches, get_text_bytes
from deskhours.llm.tokenizer import TOKEN_ID_DTYPE, Encoder, make_encoder_factory
from deskhours.llm.words import slice_bytes
from deskhours.sources import folders
from deskhours.workspace import scratch

_FILES_SCHEMA = (
    "file string, n_docs long, n_tokens long, first_doc_id long, last_doc_id long, "
    "task int, start long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_BATCH = 1 << 19
_FILES_PER_TASK = 16


def _encode_files(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, file_tokens: int
) -> Iterator[TokenFile]:
    """Encode documents in order, flushing a file once at least ``file_tokens`` ids are buffered."""
    doc_ids, lengths, token_ids = [], [], []

    def flush() -> TokenFile:
        content = (
            pa.array(doc_ids, pa.int64()),
            np.concatenate(lengths),
            np.concatenate(token_ids),
        )
        for buffer in (doc_ids, lengths, token_ids):
            buffer.clear()
        return TokenFile.encode(*content)

    for batch in split_batches(batches):
        batch_token_ids, batch_lengths = encoder.encode(get_text_bytes(batch), end_id)
        doc_ids.extend(batch["doc_id"].to_pylist())
        lengths.append(batch_lengths)
        token_ids.append(batch_token_ids)
        if sum(map(len, token_ids)) >= file_tokens:
            yield flush()
    if token_ids:
        yield flush()


def _range_partition_and_sort(docs: DataFrame) -> DataFrame:
    # The input partition id is the last key, to spread out duplicate rows, whose order is irrelevant.
    sort_keys = ["doc_id", "text_hash", "origin"]
    df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    return (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _with_global_offsets(files: DataFrame) -> DataFrame:
    """Convert each file's ``start`` from a task-relative offset to a global stream offset."""
    totals = files.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - F.col("total")
    joined = files.join(totals.select("task", task_offset.alias("before")), "task")
    return joined.withColumn("start", F.col("start") + F.col("before")).drop(
        "task", "before"
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    *,
    vocabulary: str | None = None,
    end_id: int = 0,
    file_tokens: int = 4 << 20,
) -> None:
    """Encode each document, append ``end_id``, and store the ids in ascending ``doc_id`` order.

    A null or empty text is stored as just ``end_id``. Null document ids sort first, ties are broken
    by a hash of the text, and duplicate rows are preserved. An empty input produces an empty store.
    Columns other than ``doc_id`` and ``text`` are ignored.

    ``path`` must not contain a committed store, and executors must be able to write to it with
    PyArrow. Each task needs about ``25 * file_tokens`` bytes of memory.
    """
    spark = docs.sparkSession
    if folders.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds a token store")
    get_encoder = make_encoder_factory(spark, vocabulary)
    build_batch = make_batch_builder(_FILES_SCHEMA)
    folders.make_folder(spark, path)
    store_uri = folders.absolute_uri(spark, path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        offset = 0
        for file_idx, file in enumerate(
            _encode_files(batches, get_encoder(), end_id, file_tokens)
        ):
            file_name = f"tokens-{partition_id:06}-{file_idx:05}-{attempt_id}.dac"
            file.write(f"{store_uri}/{file_name}")
            entry = {
                "file": file_name,
                "n_docs": len(file.doc_ids),
                "n_tokens": len(file),
                "first_doc_id": file.doc_ids[0].as_py(),
                "last_doc_id": file.doc_ids[-1].as_py(),
                "task": partition_id,
                "start": offset,
            }
            yield build_batch({column: [value] for column, value in entry.items()})
            offset += len(file)

    with scratch(spark, "token-store") as materialize_temp:
        files = materialize_temp(
            _range_partition_and_sort(docs).mapInArrow(write_partition, _FILES_SCHEMA),
            "files",
        )
        staging_path = f"{path}/manifest-{uuid.uuid4().hex}"
        _with_global_offsets(files).write.parquet(staging_path)
    folders.move(spark, staging_path, f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, n_docs, n_tokens, first_doc_id, last_doc_id, start`` for each token file."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each stored document.

    ``start`` is the document's token offset in the stream. ``ids`` holds its token ids, including
    the end id, as little-endian unsigned 32-bit integers.
    """
    store_uri = folders.absolute_uri(spark, path)
    build_batch = make_batch_builder(_DOCUMENTS_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = TokenFile.open(f"{store_uri}/{entry['file']}")
            batch_starts = np.flatnonzero(
                np.diff(file.bounds[:-1] // _TOKENS_PER_BATCH, prepend=-1)
            )
            for start, end in pairwise([*batch_starts, len(file.doc_ids)]):
                bounds = file.bounds[start : end + 1]
                ids = file.between(bounds[0], bounds[-1])
                yield build_batch(
                    {
                        "doc_id": file.doc_ids[start:end],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": slice_bytes(
                            ids, (bounds - bounds[0]) * TOKEN_ID_DTYPE.itemsize
                        ),
                    }
                )

    files = read_manifest(spark, path).select("file", "start")
    n_files = files.count()
    parallelism = min(n_files, spark.sparkContext.defaultParallelism)
    n_partitions = max(1, parallelism, math.ceil(n_files / _FILES_PER_TASK))
    return files.repartition(n_partitions).mapInArrow(read_partition, _DOCUMENTS_SCHEMA)
