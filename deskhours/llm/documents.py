"""Shared Spark helpers for document operators: content hashing and batched text processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20
_INPUT_COLUMNS = ("doc_id", "text", "lang", "url")

Columns = Mapping[str, Any]


def digest(text: Column | str = "text") -> Column:
    """Return the SHA-256 of a text for use as a deduplication key. Null is treated as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias columns that no operator reads to avoid name collisions with intermediate columns."""
    names = [
        name if name in _INPUT_COLUMNS else f"own_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return docs.toDF(*names)


def restore_passthrough_columns(
    df: DataFrame, docs: DataFrame, output_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the columns of ``docs`` under their original names, followed by ``output_columns``.

    ``df`` must be derived from ``alias_passthrough_columns(docs)``.
    """
    original_columns = [
        F.col(alias).alias(name)
        for alias, name in zip(alias_passthrough_columns(docs).columns, docs.columns)
        if name.lower() not in output_columns
    ]
    return df.select(*original_columns, *output_columns)


def get_text_bytes(
    batch: pa.RecordBatch | pa.Table, column: str = "text"
) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return batch[column].cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``batch_bytes`` bytes of ``text``."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(text_sizes) // batch_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return an executor-side function that builds a batch of ``schema`` from named columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


def map_batches(
    docs: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-bounded batch of documents and return the resulting rows."""
    build_batch = make_batch_builder(schema)
    return docs.mapInArrow(
        lambda batches: map(build_batch, map(func, split_batches(batches))), schema
    )


def annotate(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns returned by ``func`` for each size-bounded batch, without a shuffle."""
    result_schema = StructType.fromDDL(schema)
    build_batch = make_batch_builder(schema)
    df = alias_passthrough_columns(docs)
    original_names = docs.columns

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            result = build_batch(func(batch.rename_columns(original_names)))
            yield pa.record_batch(
                batch.columns + result.columns, batch.column_names + result.column_names
            )

    annotated = df.mapInArrow(
        append_columns, StructType(df.schema.fields + result_schema.fields)
    )
    return restore_passthrough_columns(annotated, docs, result_schema.names)
