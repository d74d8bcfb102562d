"""Utilities for document spans: half-open [start, end) ranges of words, bytes or characters."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    collect_list,
    lit,
    struct,
)

from ripplekit.llm.texts import DOCUMENT_KEYS

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
SPAN_ROWS_SCHEMA = "doc_id BIGINT, text_key BIGINT, start BIGINT, end BIGINT"


def merge(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (start, end) rows into sorted, disjoint spans."""
    if not len(spans):
        return spans
    starts, ends = np.sort(spans, axis=0).T
    has_gap = starts[1:] > ends[:-1]
    return np.column_stack(
        [starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]]
    )


def build_span_table(
    doc_ids: np.ndarray, text_keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Build a `SPAN_ROWS_SCHEMA` table, merging consecutive rows that are contiguous within a document."""
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (
        (starts[1:] != ends[:-1])
        | (doc_ids[1:] != doc_ids[:-1])
        | (text_keys[1:] != text_keys[:-1])
    )
    columns = [
        doc_ids[is_run_start],
        text_keys[is_run_start],
        starts[is_run_start],
        ends[np.roll(is_run_start, -1)],
    ]
    return pa.table(columns, [*DOCUMENT_KEYS, "start", "end"])


def group_spans_by_document(
    df: DataFrame,
    output_column: str,
    n_partitions: int,
    combine: Callable[[np.ndarray], np.ndarray] = merge,
) -> DataFrame:
    """Collect `SPAN_ROWS_SCHEMA` rows into one ``output_column`` array per document and apply ``combine`` to it.

    The size of each group is bounded by the document's length.
    """

    def combine_span_lists(span_lists: pa.Array) -> pa.Array:
        flat_spans = np.column_stack(
            [field.to_numpy() for field in span_lists.values.flatten()]
        )
        combined = [
            combine(flat_spans[start:end])
            for start, end in pairwise(span_lists.offsets.to_pylist())
        ]
        values = pa.StructArray.from_arrays(
            list(np.concatenate(combined).T), ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, combined)], dtype=np.int32), values
        )

    collected_spans = collect_list(struct("start", "end")).alias(output_column)
    grouped = (
        df.repartition(n_partitions, *DOCUMENT_KEYS)
        .groupBy(*DOCUMENT_KEYS)
        .agg(collected_spans)
    )
    return grouped.withColumn(
        output_column, arrow_udf(combine_span_lists, SPANS_TYPE)(output_column)
    )


def iter_slices_outside_spans(
    items: Sequence, spans: Sequence[dict]
) -> Iterator[Sequence]:
    """Yield the slices of ``items`` before, between and after the given sorted spans."""
    position = 0
    for span in spans:
        yield items[position : span["start"]]
        position = span["end"]
    yield items[position:]


def coalesce_spans(column: str) -> Column:
    return coalesce(column, array().cast(SPANS_TYPE))


def total_span_length(column: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        column, lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
