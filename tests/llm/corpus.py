"""Small synthetic corpora covering edge cases found in real data."""

import os
import random

import pytest

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

needs_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

_SYLLABLES = "ka lo mi ne su ra té vo ñu ßi 世 界".split()


def generate_text(n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents():
    """Return (doc_id, text) rows with duplicate texts and rows, shared passages, periodic text, extreme IDs and nulls."""
    passage = generate_text(60, "passage")
    base_text = generate_text(400, "base")
    return [
        (2**63 - 1, f"{generate_text(30, 1)} {passage}"),
        (
            -(2**63),
            f"{generate_text(20, 2)}\n\n{passage[:200]}\t{generate_text(20, 3)}",
        ),
        (5, base_text),
        (3, base_text),
        (3, base_text),
        (3, generate_text(50, 4) + " " + passage),
        (8, base_text[:900] + " changed " + base_text[900:]),
        (9, base_text.upper()),
        (10, None),
        (11, ""),
        (12, " \t\r\n\v\f "),
        (13, "one"),
        (14, "a " * 300),
        (15, "a " * 40 + "ab" * 200),
        (16, "nul\x00 no\u00a0break \x1c \u2003wide \u0085 😀 " * 12),
        (17, f"{generate_text(40, 5)} {generate_text(40, 5)}"),
        (None, base_text),
        (None, None),
        *(
            (
                100 + i,
                f"{generate_text(15, 100 + i)} {passage[: 40 + 9 * i]} {generate_text(15, 200 + i)}",
            )
            for i in range(30)
        ),
    ]
