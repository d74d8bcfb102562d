"""Tests for tokenization, sequence packing and token files."""

import itertools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, models

from ripplekit.llm import jobs
from ripplekit.llm.grouping import Island
from ripplekit.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from ripplekit.llm.tokens import Encoder, vocabulary_path
from ripplekit.session import sql_settings
from tests.llm.corpus import needs_vocabularies

_BYTE_BPE = "byte_bpe_50k.json"
_WORD_BPE = "word_bpe_49k.json"
_FRAGMENTS = [*" \n\t\x1c\x85\xa0\u2003\u3000a1.'Σ\u0301世—😀"]
_FRAGMENTS += [" ", " ", "'s", "word", " Word", " é", ",", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[_BYTE_BPE, _WORD_BPE])
def encoders(request):
    tokenizer_json = Path(vocabulary_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, 7, {}), Tokenizer.from_str(tokenizer_json)


def _make_triplet_lengths(n_bins):
    """Generate length triplets that exactly fill ``n_bins`` bins of 1,000. Best-fit decreasing packs them suboptimally."""
    rng = np.random.default_rng(n_bins)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def _loads(segments):
    """Return the length of each packed sequence, asserting that its segments have no gaps or overlaps."""
    sequence_lengths = {}
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths.get(segment.sequence_id, 0)
        sequence_lengths[segment.sequence_id] = segment.offset + segment.length
    return list(sequence_lengths.values())


@needs_vocabularies
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.by_word
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    assert Encoder(tokenizer.to_str(), 9, {}).encode(pa.array(["a a"])).to_pylist() == [
        [2, 0, 9]
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60), st.integers(0, 99))
def test_crossover_assigns_each_item_once_within_bin_capacity(lengths, seed):
    island = Island(np.array(lengths), 20, [seed])
    child = island.crossover(np.arange(len(lengths)), island.evolve([], 1, 0)[0])
    bin_loads = np.bincount(child, lengths)
    assert len(child) == len(lengths) and 0 < bin_loads.min() and bin_loads.max() <= 20


@needs_vocabularies
def test_token_file_indexes_prune_row_groups(spark, tmp_path):
    documents_df = spark.range(0, 48_000, 2).selectExpr(
        "id AS doc_id", "md5(CAST(id AS STRING)) AS text"
    )
    layout = TokenFileLayout(stripe_bytes=50_000, bloom_false_positives=1e-6)
    write_token_files(
        documents_df, str(tmp_path), vocabulary_path(_WORD_BPE), 1, layout
    )
    files = [
        orc.ORCFile(file) for file in sorted((tmp_path / "documents").glob("*.orc"))
    ]
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(0, 48_000, 2))

    def lookup_with_scan_count(doc_id):
        lookup_df = read_token_files(spark, str(tmp_path), [doc_id])
        matched_ids = [row.doc_id for row in lookup_df.collect()]
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return matched_ids, scan.metrics().apply("numOutputRows").value()

    with sql_settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert lookup_with_scan_count(500) == ([500], 1000)
        assert lookup_with_scan_count(501) == ([], 0)
