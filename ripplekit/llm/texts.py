"""Utilities for running Python UDFs over texts in bounded-size chunks and for building document join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Bytes of text that a task processes at a time. Intermediate arrays use tens of times as much memory.
CHUNK_BYTES = 2**21

# Composite key for joining results back to documents, since doc_id alone may not be unique.
DOCUMENT_KEYS = ("doc_id", "text_key")

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def valid_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_key() -> Column:
    """Return a CRC-32 checksum that distinguishes different texts with the same id."""
    return crc32(to_utf8_bytes())


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of documents and the key expression used to join results back to them."""

    documents: DataFrame
    key: Column

    @classmethod
    def of(cls, documents: DataFrame) -> Corpus:
        """Create a corpus. If all non-null ids are unique, they get the constant key 0 to avoid shuffle overhead."""
        duplicate_ids = (
            documents.where("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .count()
            .where("count > 1")
        )
        has_unique_id = isnotnull("doc_id") & duplicate_ids.isEmpty()
        return cls(documents, when(has_unique_id, 0).otherwise(text_key()))

    @property
    def texts(self) -> DataFrame:
        """The (doc_id, text_key, binary text) rows of documents with a non-null id."""
        columns = (
            col("doc_id").cast("long"),
            self.key.alias("text_key"),
            to_utf8_bytes().alias("text"),
        )
        return self.documents.where("doc_id IS NOT NULL").select(*columns)

    def with_finding(self, results: DataFrame, name: str) -> DataFrame:
        """Left-join column ``name`` from ``results``, which must have at most one row per `DOCUMENT_KEYS` value."""
        alias = unique_column_name(self.documents, "finding")
        result_structs = results.select(struct(*DOCUMENT_KEYS, name).alias(alias))
        result = col(alias)
        join_condition = (col("doc_id") == result.doc_id) & (
            self.key == result.text_key
        )
        return (
            self.documents.join(result_structs, join_condition, "left")
            .withColumn(name, result[name])
            .drop(alias)
        )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    alias = unique_column_name(df, "record")
    df = df.withColumn(alias, struct_column)
    return df.withColumns(
        {name: col(alias)[name] for name in df.schema[alias].dataType.names}
    ).drop(alias)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def total_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, for sizing shuffles."""
    return df.select(F.sum(octet_length("text"))).first()[0] or 0


def iter_chunks(
    rows: Rows, texts: pa.Array, n_bytes: int | None = None
) -> Iterator[Rows]:
    """Yield consecutive slices of ``rows`` with about ``n_bytes`` of ``texts`` each.

    ``n_bytes`` defaults to `CHUNK_BYTES`. A text is never split across chunks.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // (n_bytes or CHUNK_BYTES), prepend=-1)
    )
    for start, end in pairwise([*chunk_starts.tolist(), len(rows)]):
        yield rows[start:end]


def map_chunks(
    func_factory: Callable[[], Callable[..., object]],
    result_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Compute a column chunk by chunk with an Arrow UDF.

    ``func_factory`` is called once per task. It must return a function that takes one Arrow array per input column
    and returns an Arrow array or a list of values.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for chunk in iter_chunks(batch, batch.field(0)):
                yield pa.array(func(*chunk.flatten()), arrow_type)

    arguments = struct(
        *(
            column.alias(f"argument_{i}")
            for i, column in enumerate((text, *extra_columns))
        )
    )
    # Marked nondeterministic only to stop the optimizer from duplicating this expensive UDF call in filters.
    return arrow_udf(process_batches, result_type).asNondeterministic()(arguments)


def map_texts(
    func: Callable[..., object], result_type: str, text: Column, *extra_columns: Column
) -> Column:
    """Apply ``func`` to the Python values of each row, using `map_chunks`."""

    def apply_to_rows(*arrays: pa.Array) -> list:
        return list(map(func, *(array.to_pylist() for array in arrays)))

    return map_chunks(lambda: apply_to_rows, result_type, text, *extra_columns)


def as_list(texts: pa.Array) -> list:
    """Convert a string or binary array to a Python list, many times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into a binary array without copying it. This is the inverse of `concat_texts`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a chunk. Text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> Words:
        """Split texts into words on runs of the given ASCII separators."""
        data, text_bounds = concat_texts(texts)
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        follows_boundary = np.append(True, ~is_word_byte)
        precedes_boundary = np.append(~is_word_byte, True)
        follows_boundary[text_bounds] = precedes_boundary[text_bounds] = True
        starts = np.flatnonzero(is_word_byte & follows_boundary[:-1])
        inclusive_ends = np.flatnonzero(is_word_byte & precedes_boundary[1:])
        word_bounds = np.append(0, np.cumsum(inclusive_ends + 1 - starts))
        words = split_at_offsets(
            data.translate(None, separators), word_bounds
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(starts, text_bounds),
        )

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
