"""Tests for nearest neighbour toxicity scoring. The insults are nonsense words made up for these tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ripplekit.llm import jobs
from ripplekit.llm.block_max import BlockMaxIndex
from tests.llm.corpus import generate_text
from tests.support import Tables, spy_on

_INSULTS = "grobnik zarfle quux blörgh snivvet wump".split()
_LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def _make_text(seed):
    """Generate a text, inserting two insults if ``seed`` is a multiple of seven."""
    insults = random.Random(seed).sample(_INSULTS, 2) if seed % 7 == 0 else []
    return " ".join(
        [
            generate_text(40, seed),
            *(f"“{insult.upper()}”!" for insult in insults),
            generate_text(40, -seed - 1),
        ]
    )


def test_block_max_search_is_exact_and_skips_blocks():
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 9, (3000, 40)) * (rng.random((3000, 40)) < 0.004) / 8
    weights[:, 0] = 1 / 64
    rows, terms = np.nonzero(weights)
    index = BlockMaxIndex(rows, terms, weights[rows, terms], 40, block_size=8)
    for query in weights[(weights > 0).sum(axis=1) > 1][:50]:
        with spy_on(BlockMaxIndex, "_score") as score_spy:
            top_rows, scores = index.search(np.flatnonzero(query), query[query > 0], 3)
        assert (
            top_rows.tolist()
            == np.argsort(-(weights @ query), kind="stable")[:3].tolist()
        )
        assert scores.tolist() == (weights @ query)[top_rows].tolist()
        assert (
            sum(len(call.args[1]) for call in score_spy.call_args_list) < 3000 / 8 / 2
        )


def test_held_out_scores_are_accurate_and_calibrated(spark, data_dir):
    tables = Tables(data_dir / "sf0.1")
    label_by_doc_id = {row["doc_id"]: row["toxic"] for row in tables["labels"]}
    held_out_rows = (
        jobs.toxicity_scores(spark, tables.path).filter("held_out").collect()
    )
    labels, scores = np.array(
        [
            (label_by_doc_id[row.doc_id], row.score)
            for row in held_out_rows
            if row.doc_id in label_by_doc_id
        ]
    ).T
    assert (
        2 * labels[scores >= 0.5].sum() / (labels.sum() + (scores >= 0.5).sum()) > 0.9
    )
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)
    assert ((scores - labels) ** 2).mean() < 0.02
