"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a binary trie self-join.

A single trie of all fingerprints would not fit in one task. If the bits are split into ``max_distance + 1`` blocks,
any two fingerprints within that distance match on at least one block, so they share a subtrie in the trie that
branches on that block first. Each subtrie is self-joined independently. Subtries that are too large, due to corpus
size or skew from near duplicates, are split recursively on their remaining bits. No matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    explode,
    isnull,
    lit,
    struct,
)

from ripplekit.llm.hamming_trie import find_connected_components
from ripplekit.llm.stages import materialize_stage
from ripplekit.llm.texts import unique_column_name, map_texts, text_key, to_utf8_bytes
from ripplekit.operators.frames import union_all
from ripplekit.operators.graph.model import Graph
from ripplekit.operators.graph.paths import connected_components
from ripplekit.operators.lineage import materialize_with_count, tidy
from ripplekit.operators.skew import salted_join
from ripplekit.session import partitions_for

MAX_SUBTRIE_SIZE = 4096

_BITS = 64
_SIGNED_BITS = [*(1 << bit for bit in range(_BITS - 1)), -1 << _BITS - 1]
_SEED = 42
_SHINGLES_PER_BATCH = 2**16
_SUBTRIE_KEYS = ("mask", "prefix")


@tidy
def simhash_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Null and empty texts have fingerprint 0 and are matched normally. Rows with
    a null id are matched too; a component containing only such rows has a null ``component_id``. Rows that share an
    id are grouped by their own texts. Other columns are ignored.
    """
    groups = _group_near_duplicates(documents, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


@tidy
def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row per `simhash_groups` group, preferring the smallest non-null id."""
    groups = _group_near_duplicates(documents, shingle_words, max_distance)
    alias = unique_column_name(documents, "first")
    representatives = materialize_stage(
        groups.select(col("first").alias(alias)).distinct()
    )
    representative_key = col(alias)
    matched = documents.join(
        representatives, _document_sort_key(text_key()) == representative_key
    )
    return matched.dropDuplicates([alias]).drop(alias)


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Return the signed SimHash of a text: the bits set in more than half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    ends = np.append(space_offsets[shingle_words - 1 :], len(normalized))
    starts = np.append(0, space_offsets + 1)[: len(ends)]
    bit_counts = np.zeros(_BITS, np.int64)
    for offset in range(0, len(ends), _SHINGLES_PER_BATCH):
        spans = zip(
            *(
                bound[offset : offset + _SHINGLES_PER_BATCH].tolist()
                for bound in (starts, ends)
            ),
            strict=True,
        )
        digests = b"".join(
            [xxhash.xxh64_digest(normalized[start:end], _SEED) for start, end in spans]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(ends)).tobytes(), "big", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_subtrie: int = MAX_SUBTRIE_SIZE
) -> DataFrame:
    """Return (src, dst) edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance`` would. Each subtrie emits a
    spanning forest, so it never has more edges than members.
    """
    spark = fingerprints.sparkSession
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    n_pending = fingerprints.count()
    forests = []
    while n_pending or not forests:
        members = pending.select(
            "fingerprint", explode(_next_masks(max_distance + 1)).alias("mask")
        )
        members = members.withColumn(
            "prefix", col("fingerprint").bitwiseAND(col("mask"))
        )
        can_split = _BITS - bit_count("mask") > max_distance
        oversized = materialize_stage(
            members.groupBy(*_SUBTRIE_KEYS)
            .count()
            .filter((col("count") > max_subtrie) & can_split)
        )
        joinable = salted_join(members, oversized, _SUBTRIE_KEYS, "left_anti")
        joinable = joinable.repartition(
            partitions_for(spark, n_pending * (max_distance + 1)), *_SUBTRIE_KEYS
        )
        self_join = partial(_connect_subtries, budget=max_distance)
        forests.append(
            materialize_stage(
                joinable.sortWithinPartitions(*_SUBTRIE_KEYS).mapInArrow(
                    self_join, "src BIGINT, dst BIGINT"
                )
            )
        )
        if n_pending := oversized.select(F.sum("count")).first()[0]:
            pending = materialize_stage(
                salted_join(members, oversized, _SUBTRIE_KEYS, "left_semi").distinct()
            )
    return union_all(*forests)


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (doc_id, fingerprint, first) per row, where ``first`` is the minimum `_document_sort_key` in its group."""
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            f"shingles need a word, and the distance must be below {_BITS}"
        )
    simhash = map_texts(
        partial(fingerprint, shingle_words=shingle_words), "BIGINT", to_utf8_bytes()
    )
    fingerprinted = materialize_stage(
        documents.select(
            "doc_id", text_key().alias("text_key"), simhash.alias("fingerprint")
        )
    )
    deduplicated = fingerprinted.groupBy("fingerprint").agg(
        F.min(_document_sort_key(col("text_key"))).alias("first")
    )
    distinct, n_distinct = materialize_with_count(deduplicated)
    vertices = distinct.withColumn("node", col("fingerprint"))
    components = materialize_stage(
        connected_components(
            Graph(
                vertices, find_near_duplicate_edges(distinct, max_distance), n_distinct
            )
        )
    )
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    by_fingerprint = salted_join(
        components.select("fingerprint", "component"), representatives, "component"
    )
    return salted_join(fingerprinted, by_fingerprint, "fingerprint")


def _document_sort_key(key: Column) -> Column:
    """Return a struct that sorts documents by id, nulls last, and then by ``key``."""
    return struct(
        isnull("doc_id").alias("nameless"), col("doc_id"), key.alias("text_key")
    )


def _next_masks(n_blocks: int) -> Column:
    """Split the bits not set in ``mask`` into ``n_blocks`` blocks and return the mask extended by each block."""

    def extend_masks(masks: pa.Array) -> pa.Array:
        masks, extended = masks.dictionary_encode(), []
        for mask in masks.dictionary.to_pylist():
            unset_bits = [bit for bit in _SIGNED_BITS if not mask & bit]
            extended.append(
                [mask | sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]
            )
        return pa.array(extended, pa.list_(pa.int64())).take(masks.indices)

    return arrow_udf(extend_masks, "ARRAY<BIGINT>")("mask")


def _connect_subtries(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges from batches sorted by subtrie.

    The last subtrie of each batch is buffered because it may continue in the next batch.
    """
    buffered = np.empty((0, 3), np.int64)
    for batch in batches:
        batch_members = np.column_stack(
            [batch[name].to_numpy() for name in (*_SUBTRIE_KEYS, "fingerprint")]
        )
        members = np.vstack([buffered, batch_members])
        in_last_subtrie = (members[:, :2] == members[-1, :2]).all(axis=1)
        buffered = members[in_last_subtrie]
        yield from _build_spanning_forest(members[~in_last_subtrie], budget)
    yield from _build_spanning_forest(buffered, budget)


def _build_spanning_forest(
    members: np.ndarray, budget: int
) -> Iterator[pa.RecordBatch]:
    if not len(members):
        return
    members = members.view(np.uint64)
    members = members[np.lexsort(members.T[::-1])]
    changes = np.vstack([np.ones((1, 3), bool), members[1:] != members[:-1]])
    is_distinct = changes.any(axis=1)
    fingerprints = members[is_distinct, 2]
    subtrie_starts = np.flatnonzero(changes[is_distinct, :2].any(axis=1))
    representatives = fingerprints[
        find_connected_components(fingerprints, subtrie_starts, budget)
    ]
    has_parent = representatives != fingerprints
    yield pa.record_batch(
        {
            "src": representatives[has_parent].view(np.int64),
            "dst": fingerprints[has_parent].view(np.int64),
        }
    )
