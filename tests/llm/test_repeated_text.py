"""Tests for deduplicating word windows and byte substrings."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ripplekit.llm import jobs, repeats, suffix_dedup, texts
from ripplekit.llm.prefix_free import PrefixFreeParser
from ripplekit.llm.substrings import rolling_hashes
from ripplekit.llm.texts import Words, concat_ranges
from tests.llm.corpus import generate_text
from tests.support import spy_on


@pytest.fixture
def tiny_units(monkeypatch, as_if_large):
    """Lower size limits to force many chunks, two counting passes of two shuffles, split texts and oversized buckets."""
    monkeypatch.setattr(texts, "CHUNK_BYTES", 1500)
    monkeypatch.setattr(repeats, "MAX_FAN_OUT", 5)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_PASSAGE", 700)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_BUCKET", 100)


def _document_rows(tables):
    return [(row["doc_id"], row["text"]) for row in tables["documents"]]


@settings(deadline=None)
@given(st.lists(st.text("ab \n", max_size=12), min_size=1, max_size=6))
def test_word_split_matches_python_split(input_texts):
    words = Words.split(pa.array(input_texts), b" \n")
    decoded_words = words.distinct.take(words.codes).to_pylist()
    assert [decoded_words[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == [
        t.encode().split() for t in input_texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([3, 2**63 + 11, 2**40]), max_size=30), st.integers(1, 5)
)
def test_rolling_hashes_match_iff_windows_match(values, window_size):
    hashes = rolling_hashes(np.array(values, np.uint64), window_size).tolist()
    windows = [
        tuple(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"abc" * 4, b"xyzzy"]), min_size=24),
    st.integers(1, 24),
)
def test_builds_suffix_array_from_dictionary_and_parse(parts, depth):
    text = b"".join(parts)
    parser = PrefixFreeParser(depth)
    phrases = parser.phrases(pa.array([text]))
    counts = phrases.last - phrases.first + 1
    assert concat_ranges(phrases.first, counts).tolist() == list(
        range(len(text) - depth + 1)
    )

    contexts = [
        text[first : last + depth] for first, last in zip(phrases.first, phrases.last)
    ]
    phrase_indices = np.repeat(np.arange(len(counts)), counts)
    offsets = concat_ranges(0 * counts, counts)
    order, group_starts = parser.sort_suffixes(
        contexts, phrases.trigger - phrases.first, phrase_indices, offsets
    )
    suffixes = [text[position : position + depth] for position in order]
    assert suffixes == sorted(suffixes)
    assert [suffixes[start] for start in group_starts] == sorted(set(suffixes))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\0", b"abc" * 4, b"xyzzy"]), min_size=24
    ),
    st.integers(1, 24),
)
def test_parse_returns_ranks_of_phrases_between_triggers(parts, depth):
    text = b"".join(parts)
    parser = PrefixFreeParser(depth)
    triggers = parser._triggers(np.frombuffer(text, np.uint8)).tolist()
    expected_phrases = []
    for start in triggers:
        end = min(start + depth, len(text))
        split_points = [
            offset + parser.trigger_width
            for offset in triggers
            if start <= offset < end - parser.trigger_width
        ]
        expected_phrases.append(
            [text[a:b] for a, b in pairwise([start, *split_points, end])]
        )
    dictionary = sorted({phrase for phrases in expected_phrases for phrase in phrases})
    ranks, bounds = parser.parse(
        pa.array([text[start : start + depth] for start in triggers])
    )
    assert [
        [dictionary[rank - 1] for rank in ranks[a:b].tolist()]
        for a, b in pairwise(bounds)
    ] == expected_phrases


def test_long_phrase_rank_sequences_sort_in_byte_order(monkeypatch):
    monkeypatch.setattr(texts, "CHUNK_BYTES", 1500)
    text = " ".join(
        f"{generate_text(12, seed % 5)} {generate_text(8, seed)}" for seed in range(300)
    ).encode()
    parser = PrefixFreeParser(100)
    suffixes = [
        text[offset : offset + 100]
        for offset in parser.phrases(pa.array([text])).trigger
    ]
    with spy_on(PrefixFreeParser, "parse") as parse_spy:
        positions, _ = parser._sort_parse(suffixes)
    assert parse_spy.call_count == 1
    assert [suffixes[index] for index in np.argsort(positions)] == sorted(suffixes)
