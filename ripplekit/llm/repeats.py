"""Count hash occurrences across a corpus, at a scale of roughly one hash per word.

One Spark row per occurrence would be many times the size of the text, so occurrences are shuffled in compressed
batches (packs). The hash range is divided into buckets of a few megabytes of text each. A task writes to at most
`MAX_FAN_OUT` buckets, which keeps the packs large; a corpus with more buckets needs one shuffle per digit of the
bucket number. The hash range is then processed in one pass per digit, so that shuffle files use no more disk space
than a single shuffle would.

Occurrences are pre-aggregated before every shuffle. Known duplicates need no further comparison and are distributed
evenly. This limits skew: however frequent a hash is, its bucket receives it from only one document per sender.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from ripplekit.llm.spans import (
    SPAN_ROWS_SCHEMA,
    build_span_table,
    group_spans_by_document,
)
from ripplekit.llm.stages import materialize_stage
from ripplekit.llm.texts import DOCUMENT_KEYS, iter_chunks, total_bytes
from ripplekit.operators.frames import union_all
from ripplekit.operators.lineage import tidy

TEXT_BYTES_PER_BUCKET = 2**22
MAX_FAN_OUT = 256
_BUCKETS_PER_TASK = 4

# Occurrences are the columns of an int64 matrix with these rows. ROUTE is a second hash that selects pass and bucket.
HASH, ROUTE, DOC_ID, TEXT_KEY, START, LENGTH = _FIELDS = range(6)

_RESOLVED = -1
_PACKS_SCHEMA = "bucket BIGINT, pack BINARY"

# Takes each occurrence's factorized hash and doc_id, and returns two masks: the occurrences now known to be
# duplicates, and those that must still be compared with the rest of the corpus.
RepeatRule = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@tidy
def repeated_spans(
    texts: DataFrame,
    occurrences_in: Callable[[pa.RecordBatch], np.ndarray],
    rule: RepeatRule,
    name: str,
) -> DataFrame:
    """Return the merged spans of the occurrences that ``rule`` flags as duplicates, as (doc_id, text_key, ``name``)."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    min_buckets = max(
        math.ceil(total_bytes(texts) / TEXT_BYTES_PER_BUCKET),
        parallelism * _BUCKETS_PER_TASK,
    )
    n_passes = n_digits = next(n for n in count(1) if n * MAX_FAN_OUT**n >= min_buckets)
    counter = _OccurrenceCounter(
        rule, math.ceil((min_buckets / n_passes) ** (1 / n_digits))
    )
    n_buckets = counter.fan_out**n_digits
    n_partitions = math.ceil(n_buckets / _BUCKETS_PER_TASK)

    def apply_per_bucket(
        packs: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            packs.repartition(n_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, schema)
        )

    def make_forwarder(digit: int) -> Callable[[pa.Table], pa.Table]:
        return lambda packs: counter.forward(
            _unpack(packs), packs["bucket"][0].as_py(), digit
        )

    def run_pass(number: int) -> DataFrame:
        def build_initial_packs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_chunks(batch, batch["text"]):
                    occurrences = _select_pass_occurrences(
                        occurrences_in(chunk), number, n_passes
                    )
                    occurrences[ROUTE] %= n_buckets
                    initial_bucket = (
                        xxhash.xxh3_64_intdigest(occurrences[DOC_ID:].tobytes())
                        % n_buckets
                    )
                    yield from counter.forward(
                        occurrences, initial_bucket, 0
                    ).to_batches()

        packs = texts.mapInArrow(build_initial_packs, _PACKS_SCHEMA)
        for digit in range(1, n_digits):
            packs = apply_per_bucket(packs, make_forwarder(digit), _PACKS_SCHEMA)
        duplicates = apply_per_bucket(
            packs, lambda packs: counter.finish(_unpack(packs)), SPAN_ROWS_SCHEMA
        )
        return materialize_stage(
            group_spans_by_document(duplicates, name, n_partitions)
        )

    spans = union_all(*map(run_pass, range(n_passes)))
    if n_passes == 1:
        return spans
    return materialize_stage(
        group_spans_by_document(
            spans.select(*DOCUMENT_KEYS, inline(name)), name, n_partitions
        )
    )


def _select_pass_occurrences(
    occurrences: np.ndarray, number: int, n_passes: int
) -> np.ndarray:
    """Select the occurrences for pass ``number``, dividing ROUTE by ``n_passes`` in place for bucket routing."""
    if n_passes == 1:
        return occurrences
    occurrences[ROUTE], pass_numbers = np.divmod(occurrences[ROUTE], n_passes)
    return occurrences.compress(pass_numbers == number, axis=1)


@dataclass(frozen=True)
class _OccurrenceCounter:
    rule: RepeatRule
    fan_out: int

    def forward(self, occurrences: np.ndarray, bucket: int, digit: int) -> pa.Table:
        """Count occurrences, then pack them for the buckets whose numbers differ from ``bucket`` only at ``digit``."""
        unresolved, duplicates = self._count(occurrences)
        unresolved[ROUTE], target_digits = np.divmod(unresolved[ROUTE], self.fan_out)
        duplicates[HASH], duplicates[ROUTE] = 0, _RESOLVED
        balanced_digits = np.linspace(
            0, self.fan_out, duplicates.shape[1], endpoint=False
        )
        target_digits = np.append(target_digits, balanced_digits).astype(np.uint16)
        ordered = np.hstack([unresolved, duplicates]).take(
            np.argsort(target_digits, kind="stable"), axis=1
        )
        sizes = np.bincount(target_digits)
        used_digits = np.flatnonzero(sizes)
        place_value = self.fan_out**digit
        target_buckets = (
            bucket + (used_digits - bucket // place_value % self.fan_out) * place_value
        )
        return pa.table(
            {"bucket": target_buckets, "pack": _pack(ordered, sizes[used_digits])}
        )

    def finish(self, occurrences: np.ndarray) -> pa.Table:
        _, duplicates = self._count(occurrences)
        return build_span_table(
            duplicates[DOC_ID],
            duplicates[TEXT_KEY],
            duplicates[START],
            duplicates[START] + duplicates[LENGTH],
        )

    def _count(self, occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_duplicate = occurrences[ROUTE] == _RESOLVED
        unresolved_idx = np.flatnonzero(~is_duplicate)
        hash_ids, _ = pd.factorize(occurrences[HASH, unresolved_idx])
        is_duplicate[unresolved_idx], should_forward = self.rule(
            hash_ids, occurrences[DOC_ID, unresolved_idx]
        )
        return occurrences.take(
            unresolved_idx[should_forward], axis=1
        ), occurrences.compress(is_duplicate, axis=1)


def _pack(occurrences: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compress consecutive groups of occurrences. Byte shuffling groups the many zero bytes for better compression."""
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_planes = (
        occurrences.view(np.uint8)
        .reshape(len(_FIELDS), occurrences.shape[1], 8)
        .transpose(0, 2, 1)
    )
    bounds = np.cumsum([0, *sizes])
    return pa.array(
        [
            compress(byte_planes[:, :, start:end].tobytes())
            for start, end in pairwise(bounds)
        ],
        pa.binary(),
    )


def _unpack(packs: pa.Table) -> np.ndarray:
    """Decompress packs. Shuffle order is nondeterministic, so sort them to make task retries write the same bytes."""
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [
        np.frombuffer(decompress(pack), np.uint8)
        for pack in sorted(packs["pack"].to_pylist())
    ]
    byte_planes = np.concatenate(
        [part.reshape(len(_FIELDS), 8, -1) for part in parts], axis=2
    )
    return np.stack(list(byte_planes.transpose(1, 0, 2)), axis=2).view(np.int64)[
        :, :, 0
    ]
