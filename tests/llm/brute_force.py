"""Brute-force Python reference implementations of the corpus operators, for lists of (doc_id, text) rows."""

import hashlib
import re
import string
import zlib

import numpy as np
import xxhash
from tokenizers import Tokenizer

from ripplekit.llm.tokens import vocabulary_path

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus_sort_key(row):
    return row[0] is None, row[0] or 0, zlib.crc32((row[1] or "").encode())


def find_pattern_secrets(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def simhash(text, size=4):
    tokens = words((text or "").translate(_LOWER))
    shingles = (
        [" ".join(tokens[i : i + size]) for i in range(max(1, len(tokens) - size + 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_groups(fingerprints, max_distance):
    groups = []
    for value in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            frozenset({value}).union(*matching_groups)
        ]
    return set(groups)


def token_ids(texts, vocabulary, eos_id):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def nearest(vectors, query_ids, k):
    """Yield each query ID with its top-k (vec_id, score) pairs by inner product, excluding the query itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).cumsum(axis=1)[:, -1]
        top_indices = [i for i in np.lexsort([ids, -scores]) if ids[i] != query_id][:k]
        yield query_id, [(int(ids[i]), float(scores[i])) for i in top_indices]
