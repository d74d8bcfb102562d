"""Benchmark contamination detection using an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, pmod, struct, xxhash64

from ripplekit.llm.spans import merge
from ripplekit.llm.texts import map_chunks, total_bytes, valid_text, with_struct_fields
from ripplekit.operators.lineage import CheckpointedLoop

# Each task's automaton uses about 400 bytes of memory per byte of benchmark text.
MAX_AUTOMATON_TEXT = 2**20

# Word characters are digits, letters and all non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(byte for byte in range(128) if not _WORD.match(chr(byte)))
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_HITS_TYPE = (
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, char_start: BIGINT, char_end: BIGINT>>"
)
_SCAN_RESULT_SCHEMA = f"n_words BIGINT, hits {_HITS_TYPE}, item_ids ARRAY<STRING>"


def find_benchmark_text(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    *,
    text_columns: Sequence[str] = ("text",),
    max_automaton_text: int = MAX_AUTOMATON_TEXT,
) -> DataFrame:
    """Find every occurrence of a benchmark n-gram of ``window`` words. Shorter items must match in full.

    ``benchmark_df`` has an ``item_id`` and ``text_columns``, such as a question and an answer, which are matched
    independently. Matching ignores differences in ASCII case, punctuation and whitespace. Every row of ``docs_df``
    is returned, with these columns added or replaced:

    - ``n_words``: the document's word count;
    - ``hits``: the maximal matched spans, as word offsets and character offsets into the original text;
    - ``item_ids``: the ids of the matched items, as sorted, distinct strings.

    Null text is treated as empty. Items are deduplicated, and an item with a null id produces hits but is omitted
    from ``item_ids``.

    Documents are scanned once, without a shuffle. A benchmark larger than ``max_automaton_text`` bytes is split
    into shards of about that size, which takes one scan per shard and gives the same result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    text_col = explode(array(*map(valid_text, text_columns)))
    items_df = benchmark_df.select(
        col("item_id").cast("string"), text_col.alias("text")
    ).distinct()
    n_shards = math.ceil(total_bytes(items_df) / max_automaton_text) or 1

    loop = CheckpointedLoop(docs_df.sparkSession)
    result_df = docs_df.withColumns(
        {"hits": array().cast(_HITS_TYPE), "item_ids": array().cast("ARRAY<STRING>")}
    )
    for shard in range(n_shards):
        shard_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), n_shards) == shard
        ).collect()
        make_scanner = partial(_Scanner, list(map(tuple, shard_items)), window)
        scan = map_chunks(
            make_scanner,
            _SCAN_RESULT_SCHEMA,
            valid_text().cast("binary"),
            col("hits"),
            col("item_ids"),
        )
        result_df = with_struct_fields(
            loop.save(result_df) if shard else result_df, scan
        )
    return result_df


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    *,
    text_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Drop documents in which `find_benchmark_text` finds a match, leaving the other rows unchanged."""
    wrapped_df = docs_df.select("text", struct("*").alias("row"))
    scanned_df = find_benchmark_text(
        wrapped_df, benchmark_df, window, text_columns=text_columns
    )
    return scanned_df.filter(F.size("hits") == 0).select("row.*")


class _Scanner:
    """Aho-Corasick matcher for one benchmark shard. Patterns and texts are space-padded so only whole words match."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._sizes: list[int] = []
        self._items: list[set[str | None]] = []
        for item_id, text in items:
            words = text.encode().translate(_NORMALIZATION_TABLE).split()
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                self._add(
                    _join_and_pad_words(words[start : start + size]).decode("latin-1"),
                    size,
                    item_id,
                )
        self._automaton.make_automaton()

    def __call__(
        self, texts: pa.Array, hits: pa.Array, item_ids: pa.Array
    ) -> list[tuple]:
        return list(
            map(self._scan, texts.to_pylist(), hits.to_pylist(), item_ids.to_pylist())
        )

    def _add(self, pattern: str, size: int, item_id: str | None) -> None:
        pattern_id = self._automaton.get(pattern, len(self._sizes))
        if pattern_id == len(self._sizes):
            self._automaton.add_word(pattern, pattern_id)
            self._sizes.append(size)
            self._items.append(set())
        self._items[pattern_id].add(item_id)

    def _scan(self, text: bytes, hits: list[dict], item_ids: list[str]) -> tuple:
        """Scan one document and merge its matches with those from earlier shards."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        normalized = _join_and_pad_words(words)
        matches = (
            list(self._automaton.iter(normalized.decode("latin-1")))
            if self._sizes
            else []
        )
        if not matches:
            return len(words), hits, item_ids
        end_offsets, pattern_ids = zip(*matches, strict=True)
        word_ends = np.searchsorted(
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")), end_offsets
        )
        spans = np.column_stack(
            [
                word_ends - [self._sizes[pattern_id] for pattern_id in pattern_ids],
                word_ends,
            ]
        )
        merged_spans = merge(
            np.vstack([spans, *([hit["start"], hit["end"]] for hit in hits)])
        ).tolist()
        char_spans = [word.span() for word in _WORD.finditer(text.decode())]
        matched_ids = set(item_ids).union(
            *(self._items[pattern_id] for pattern_id in set(pattern_ids))
        ) - {None}
        merged_hits = [
            (start, end, char_spans[start][0], char_spans[end - 1][1])
            for start, end in merged_spans
        ]
        return len(words), merged_hits, sorted(matched_ids)


def _join_and_pad_words(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "
