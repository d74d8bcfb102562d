"""Exact substring deduplication using suffix arrays over a prefix-free parse.

Identical substrings end their phrases with the same trigger, so the corpus suffix array can be partitioned by trigger:

1. Count the triggers. A phrase with a unique trigger cannot start a duplicate and does not need to be sorted.
2. Shuffle the remaining phrases by trigger, along with the text that follows them. In each bucket, the suffix arrays
   of the dictionary and the parse determine the suffix order, and hence the first occurrence of each substring.
3. Mark every sorted suffix that is not a first occurrence as a duplicate.

Hashes are used only for candidate selection and partitioning. Comparisons use the raw bytes, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from ripplekit.llm.prefix_free import PrefixFreeParser, slices
from ripplekit.llm.repeats import repeated_spans
from ripplekit.llm.spans import (
    SPAN_ROWS_SCHEMA,
    merge,
    coalesce_spans,
    iter_slices_outside_spans,
    build_span_table,
    group_spans_by_document,
)
from ripplekit.llm.stages import materialize_stage
from ripplekit.llm.texts import (
    DOCUMENT_KEYS,
    Corpus,
    iter_chunks,
    map_texts,
    total_bytes,
    to_utf8_bytes,
)
from ripplekit.operators.lineage import tidy
from ripplekit.operators.skew import salted_join

SUFFIXES_PER_PASSAGE = 2**20
SUFFIXES_PER_BUCKET = 2**18
_BUCKETS_PER_TASK = 16

_CONTEXTS_SCHEMA = "bucket BIGINT, doc_id BIGINT, text_key BIGINT, offset BIGINT, lead BIGINT, context BINARY"


@tidy
def remove_repeated_bytes(documents: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that has an earlier occurrence.

    An earlier occurrence is one in a document with a smaller ``doc_id``, or at a lower offset in the same document.
    Substrings may overlap but never cross document boundaries, and are matched against the original input. Every row
    is returned, with these columns added or replaced:

    - ``removed``: the merged removed spans, as byte offsets;
    - ``kept_bytes``: the remaining bytes. A span can end mid-character, so these may not be valid UTF-8.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by CRC-32. Rows with a null id are excluded from matching.
    """
    if min_length < 1:
        raise ValueError("a string needs at least one byte")
    parsing = PrefixFreeParser(min_length)
    corpus = Corpus.of(documents)
    texts = corpus.texts
    full_spans = texts.withColumns(
        {"start": lit(0), "end": F.length("text") - min_length + 1}
    )
    extract_triggers = partial(_triggers, parsing=parsing)
    candidates = repeated_spans(
        _extract_passages(full_spans, min_length),
        extract_triggers,
        _flag_repeated_triggers,
        "spans",
    )
    passages = materialize_stage(
        _extract_passages(
            texts.join(candidates, list(DOCUMENT_KEYS)).select("*", inline("spans")),
            min_length,
        )
    )

    n_buckets = math.ceil(total_bytes(passages) / SUFFIXES_PER_BUCKET) or 1
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(n_buckets, parallelism), n_buckets // _BUCKETS_PER_TASK)
    first_occurrences = _find_first_occurrences(
        passages, parsing, n_buckets, n_partitions
    )
    combined_spans = candidates.select(*DOCUMENT_KEYS, inline("spans")).union(
        first_occurrences
    )
    removals = materialize_stage(
        group_spans_by_document(
            combined_spans,
            "removed",
            n_partitions,
            partial(_compute_removal_spans, length=min_length),
        )
    )

    annotated = corpus.with_finding(removals, "removed").withColumn(
        "removed", coalesce_spans("removed")
    )
    return annotated.withColumn(
        "kept_bytes",
        map_texts(_remove_byte_spans, "BINARY", to_utf8_bytes(), col("removed")),
    )


def _extract_passages(spans: DataFrame, length: int) -> DataFrame:
    """Extract bounded-size passages of ``text`` covering all substrings that start in [``start``, ``end``)."""
    offsets = sequence(
        col("start").cast("long"), col("end") - 1, lit(SUFFIXES_PER_PASSAGE)
    )
    exploded = spans.filter("start < end").withColumn("offset", explode(offsets))
    n_starts = least(col("end") - col("offset"), lit(SUFFIXES_PER_PASSAGE))
    passage = substring("text", col("offset") + 1, n_starts + length - 1)
    return exploded.select(*DOCUMENT_KEYS, "offset", passage.alias("text"))


def _triggers(passages: pa.RecordBatch, parsing: PrefixFreeParser) -> np.ndarray:
    """Return one occurrence per phrase. A 32-bit hash is sufficient because collisions only cause extra sorting."""
    phrases = parsing.phrases(passages["text"])
    doc_ids, text_keys, offsets = (
        passages[name].to_numpy()[phrases.text] for name in (*DOCUMENT_KEYS, "offset")
    )
    starts = offsets + phrases.offset_in_text
    lengths = phrases.last - phrases.first + 1
    partition_hash, short_hash = np.divmod(phrases.trigger_hash, 2**32)
    return np.stack([short_hash, partition_hash, doc_ids, text_keys, starts, lengths])


def _flag_repeated_triggers(
    hash_numbers: np.ndarray, _doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag all occurrences of repeated triggers as candidates, and the first of each trigger for further matching."""
    is_first = np.diff(np.maximum.accumulate(hash_numbers), prepend=-1) > 0
    return np.bincount(hash_numbers)[hash_numbers] > 1, is_first


def _find_first_occurrences(
    passages: DataFrame, parsing: PrefixFreeParser, n_buckets: int, n_partitions: int
) -> DataFrame:
    """Return the spans of start offsets at which a substring occurs for the first time."""

    def parse_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, batch["text"]):
                yield _deduplicate_contexts(
                    [_extract_contexts(chunk, parsing, n_buckets)]
                )

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct: list[pa.RecordBatch] = []
        for batch in batches:
            distinct = [_deduplicate_contexts([*distinct, batch])]
        yield from _find_first_occurrences_in_bucket(*distinct, parsing).to_batches()

    contexts = _split_skewed_buckets(
        passages.mapInArrow(parse_passages, _CONTEXTS_SCHEMA), parsing.depth
    )
    all_starts = _starts(parsing.depth)
    starts_in_slice = F.filter(
        all_starts, lambda start: _slice_id(start, parsing.depth) == col("slice")
    )
    starts = when(isnull("n_slices"), all_starts).otherwise(starts_in_slice)
    shuffled = (
        contexts.repartition(n_partitions, "bucket", "slice")
        .withColumn("starts", starts)
        .drop("n_slices")
    )
    return shuffled.groupBy("bucket", "slice").applyInArrow(
        process_bucket, SPAN_ROWS_SCHEMA
    )


def _extract_contexts(
    passages: pa.RecordBatch, parsing: PrefixFreeParser, n_buckets: int
) -> pa.RecordBatch:
    phrases = parsing.phrases(passages["text"])
    source = passages.drop_columns("text").take(phrases.text)
    return pa.record_batch(
        {
            "bucket": phrases.trigger_hash % n_buckets,
            "doc_id": source["doc_id"],
            "text_key": source["text_key"],
            "offset": source["offset"].to_numpy() + phrases.offset_in_text,
            "lead": phrases.trigger - phrases.first,
            "context": slices(
                phrases.data, phrases.first, phrases.last + parsing.depth
            ),
        }
    )


def _deduplicate_contexts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Keep the first row per distinct context, in corpus order. Later duplicates cannot contain a first occurrence."""
    contexts = pa.concat_batches(batches)
    order = np.lexsort(
        [contexts[name].to_numpy() for name in ("offset", "text_key", "doc_id")]
    )
    _, first_indices = np.unique(
        contexts["context"].dictionary_encode().indices.to_numpy()[order],
        return_index=True,
    )
    return contexts.take(order[np.sort(first_indices)])


def _split_skewed_buckets(contexts: DataFrame, length: int) -> DataFrame:
    """Add ``slice`` and ``n_slices`` to split buckets skewed by triggers with many distinct contexts.

    Suffixes in a skewed bucket are hash-partitioned by their first ``length`` bytes, so identical substrings are
    colocated. Each context is replicated to every slice that contains one of its suffixes.
    """
    n_slices = ceil(F.sum(F.length("context") - length + 1) / (2 * SUFFIXES_PER_BUCKET))
    skewed_buckets = materialize_stage(
        contexts.groupBy("bucket")
        .agg(n_slices.alias("n_slices"))
        .filter("n_slices > 1")
    )
    suffix_slices = array_distinct(
        transform(_starts(length), lambda start: _slice_id(start, length))
    )
    target_slices = when(isnull("n_slices"), array(lit(0))).otherwise(suffix_slices)
    return salted_join(contexts, skewed_buckets, "bucket", "left").withColumn(
        "slice", explode(target_slices)
    )


def _starts(length: int) -> Column:
    return sequence(lit(0), F.length("context") - length)


def _slice_id(start: Column, length: int) -> Column:
    return pmod(xxhash64(substring("context", start + 1, length)), col("n_slices"))


def _find_first_occurrences_in_bucket(
    contexts: pa.RecordBatch, parsing: PrefixFreeParser
) -> pa.Table:
    """Find each substring's first occurrence by minimum suffix index, since suffixes are indexed in corpus order."""
    context_indices = pc.list_parent_indices(contexts["starts"]).to_numpy()
    starts = contexts["starts"].flatten().to_numpy()
    order, group_starts = parsing.sort_suffixes(
        contexts["context"].to_pylist(),
        contexts["lead"].to_numpy(),
        context_indices,
        starts,
    )
    first_indices = np.sort(np.minimum.reduceat(order, group_starts))
    doc_ids, text_keys, offsets = (
        contexts[name].to_numpy()[context_indices[first_indices]]
        for name in (*DOCUMENT_KEYS, "offset")
    )
    positions = offsets + starts[first_indices]
    return build_span_table(doc_ids, text_keys, positions, positions + 1)


def _compute_removal_spans(suspects_and_firsts: np.ndarray, length: int) -> np.ndarray:
    """Subtract first occurrences from the candidate spans and return the merged byte spans to remove.

    First occurrences lie within the candidate spans, so pairing the sorted endpoints of both gives the ranges in
    which duplicates start.
    """
    duplicate_spans = np.sort(suspects_and_firsts, axis=None).reshape(-1, 2)
    return merge(
        duplicate_spans[duplicate_spans[:, 0] < duplicate_spans[:, 1]] + [0, length - 1]
    )


def _remove_byte_spans(text: bytes, removed: list[dict]) -> bytes:
    return b"".join(iter_slices_outside_spans(text, removed))
