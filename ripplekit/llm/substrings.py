"""Cross-document deduplication of word sequences using Rabin-Karp hashes over a sliding window."""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ripplekit.llm.repeats import repeated_spans
from ripplekit.llm.spans import coalesce_spans, iter_slices_outside_spans
from ripplekit.llm.texts import (
    DOCUMENT_KEYS,
    Corpus,
    Words,
    as_list,
    map_texts,
    concat_ranges,
    to_utf8_bytes,
    with_struct_fields,
)

_WHITE_SPACE = b" \t\n\v\f\r"
_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")

# Any large odd number works as the base, since odd numbers are invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def remove_repeated_windows(
    documents: DataFrame, window: int = 13, *, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and repeats within a single document are kept. Every row is returned, with these columns added or replaced:

    - ``removed``: the merged removed spans, as word offsets;
    - ``n_words``: the number of words before removal;
    - ``kept_text``: the remaining words with their trailing whitespace, or joined by single spaces if
      ``keep_layout`` is false.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Each window is compared only with the roughly one million in its bucket, using 64
    additional hash bits, so the false positive probability is about 1e-13 per window regardless of corpus size.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus.of(documents)
    removals = repeated_spans(
        corpus.texts,
        partial(_hash_windows, size=window),
        _flag_repeated_windows,
        "removed",
    )
    annotated = corpus.with_finding(removals, "removed").withColumn(
        "removed", coalesce_spans("removed")
    )
    remove_spans = partial(_remove_word_spans, keep_layout=keep_layout)
    deduplicated = with_struct_fields(
        annotated,
        map_texts(
            remove_spans,
            "n_words BIGINT, kept_text BINARY",
            to_utf8_bytes(),
            col("removed"),
        ),
    )
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of each window of ``size`` values along the last axis."""
    n_values = values.shape[-1]
    prefix_sums = np.zeros((*values.shape[:-1], n_values + 1), np.uint64)
    np.cumsum(values * _powers(_HASH_BASE, n_values), axis=-1, out=prefix_sums[..., 1:])
    window_sums = prefix_sums[..., size:] - prefix_sums[..., :-size]
    return window_sums * _powers(_HASH_BASE_INVERSE, window_sums.shape[-1])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_windows(chunk: pa.RecordBatch, size: int) -> np.ndarray:
    """Return one occurrence per window, with an independent hash from each half of its words' 128-bit digests."""
    words = Words.split(chunk["text"], _WHITE_SPACE)
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, as_list(words.distinct))), np.uint64
    )
    hashes = rolling_hashes(
        digests.reshape(-1, 2).T.take(words.codes, axis=1), size
    ).view(np.int64)
    n_windows = np.maximum(np.diff(words.bounds) - size + 1, 0)
    chunk_offsets = concat_ranges(words.bounds[:-1], n_windows)
    document_keys = [
        np.repeat(chunk[column].to_numpy(), n_windows) for column in DOCUMENT_KEYS
    ]
    starts = chunk_offsets - np.repeat(words.bounds[:-1], n_windows)
    return np.stack(
        [
            *hashes.take(chunk_offsets, axis=1),
            *document_keys,
            starts,
            np.full_like(starts, size),
        ]
    )


def _flag_repeated_windows(
    hash_numbers: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, hash_numbers, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[hash_numbers]
    return is_duplicate, ~is_duplicate


def _remove_word_spans(
    text: bytes, removed: list[dict], keep_layout: bool
) -> tuple[int, bytes]:
    words = text.split()
    if not keep_layout:
        return len(words), b" ".join(
            b" ".join(run) for run in iter_slices_outside_spans(words, removed) if run
        )
    if removed:
        text = b"".join(
            b"".join(run)
            for run in iter_slices_outside_spans(
                _WORD_AND_WHITESPACE.findall(text), removed
            )
        )
    return len(words), text
