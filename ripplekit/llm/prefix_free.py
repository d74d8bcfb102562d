"""Prefix-free parsing (Boucher et al., 2019), for sorting the suffixes of repetitive text to a fixed depth.

A *trigger* is a content-defined window of text selected by rolling hashes. A *phrase* runs from just after the
start of one trigger to the end of the next. As a phrase contains no other trigger, none of its suffixes is a proper
prefix of another phrase suffix. Two suffixes of the text are therefore ordered by their phrase suffixes, which are
sorted once per distinct phrase, with ties broken by the rest of the parse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ripplekit.llm.texts import (
    iter_chunks,
    concat_texts,
    split_at_offsets,
    concat_ranges,
)

_HASH_BASE = np.uint32(0x9E3779B1)
_GRAM_BYTES = 4


@dataclass(frozen=True)
class Phrases:
    """Phrases stored as offsets into ``data``. Each covers the suffixes that start from ``first`` to ``last``."""

    data: bytes
    text: np.ndarray
    offset_in_text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray
    trigger_hash: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """A prefix-free parser for comparing suffixes on their first ``depth`` bytes.

    A window is a trigger if its first or last n-gram has the minimum hash in the window. Unlike "hash divisible
    by p", this guarantees a complete trigger in any ``depth`` bytes of any text. Suffixes that share their first
    ``depth`` bytes therefore start in phrases that end with the same trigger.
    """

    depth: int

    @property
    def gram(self) -> int:
        return max(1, min(_GRAM_BYTES, self.depth // 4))

    @property
    def trigger_width(self) -> int:
        return (self.depth + self.gram + 1) // 2

    def phrases(self, texts: pa.Array) -> Phrases:
        """Parse texts of at least ``depth`` bytes. Each suffix of at least that length belongs to one phrase."""
        data, bounds = concat_texts(texts)
        triggers = self._triggers(np.frombuffer(data, np.uint8))
        text_idx = np.searchsorted(bounds, triggers, side="right") - 1
        first = np.maximum(np.append(0, triggers[:-1] + 1), bounds[text_idx])
        last = np.minimum(triggers, bounds[text_idx + 1] - self.depth)
        text_idx, first, last, triggers = np.stack([text_idx, first, last, triggers])[
            :, first <= last
        ]
        width = self.trigger_width
        digests = b"".join(
            [
                xxhash.xxh3_64_digest(data[offset : offset + width])
                for offset in triggers.tolist()
            ]
        )
        return Phrases(
            data,
            text_idx,
            first - bounds[text_idx],
            first,
            last,
            triggers,
            np.frombuffer(digests, np.int64),
        )

    def parse(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that start with a trigger as phrase ranks. Text ``i`` is ``ranks[bounds[i]:bounds[i + 1]]``.

        Ranking excludes a phrase's overlap with the previous one, which is identical for texts that match up to
        that point. The last phrase of a text extends to the end of the text.
        """
        data, text_bounds = concat_texts(texts)
        is_boundary = np.concatenate(
            [*map(self._starts_phrase, iter_chunks(texts, texts)), [True]]
        )
        offsets = np.flatnonzero(is_boundary)
        return pc.rank(
            split_at_offsets(data, offsets), tiebreaker="dense"
        ).to_numpy(), np.searchsorted(offsets, text_bounds)

    def sort_suffixes(
        self,
        contexts: list[bytes],
        trigger_offsets: np.ndarray,
        context_idx: np.ndarray,
        starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array of ``contexts[context_idx[i]][starts[i]:]`` and the start of each group in it.

        Suffixes in a group share their first ``depth`` bytes. A context is a phrase plus the text after it, and
        ``trigger_offsets`` gives the position of each context's trigger.
        """
        width = self.trigger_width
        pairs = list(zip(contexts, trigger_offsets.tolist(), strict=True))
        phrase_ranks = self._rank_in_dictionary(
            [context[: offset + width] for context, offset in pairs],
            context_idx,
            starts,
        )
        parse_ranks, lcp = self._sort_parse(
            [context[offset:] for context, offset in pairs]
        )
        parse_ranks = parse_ranks[context_idx]
        order = np.argsort(phrase_ranks * len(contexts) + parse_ranks)

        # A suffix that starts d bytes before its trigger needs the parse to match on the remaining depth - d bytes.
        required_lcp = self.depth - np.arange(trigger_offsets.max() + 1)
        run_ids = np.cumsum(lcp < required_lcp[:, None], axis=1)
        group_ids = (
            phrase_ranks * (len(contexts) + 1)
            + run_ids[trigger_offsets[context_idx] - starts, parse_ranks]
        )
        return order, np.flatnonzero(np.diff(group_ids[order], prepend=-1))

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(data) - self.gram + 1, np.uint32)
        for shift in range(self.gram):
            hashes += data[shift : shift + len(hashes)]
            hashes *= _HASH_BASE
        n_grams = self.trigger_width - self.gram + 1
        min_hashes, window_size = hashes, 1
        while window_size < n_grams:
            step = min(window_size, n_grams - window_size)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (min_hashes == hashes[: len(min_hashes)])
            | (min_hashes == hashes[n_grams - 1 :])
        )

    def _starts_phrase(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the bytes that start a text or immediately follow a trigger within it."""
        data, bounds = concat_texts(texts)
        triggers = self._triggers(np.frombuffer(data, np.uint8))
        trigger_ends = triggers + self.trigger_width
        text_ends = bounds[np.searchsorted(bounds, triggers, side="right")]
        is_start = np.zeros(len(data), bool)
        is_start[bounds[:-1]] = is_start[trigger_ends[trigger_ends < text_ends]] = True
        return is_start

    def _rank_in_dictionary(
        self, phrases: list[bytes], phrase_idx: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Look up phrase suffixes in the suffix array of the distinct phrases. Equal suffixes share a rank."""
        parse = pa.array(phrases, pa.binary()).dictionary_encode()
        data, bounds = concat_texts(parse.dictionary)
        n_suffixes = np.diff(bounds) - self.trigger_width + 1
        suffixes = slices(
            data,
            concat_ranges(bounds[:-1], n_suffixes),
            np.repeat(bounds[1:], n_suffixes),
        )
        ranks = pc.rank(suffixes, tiebreaker="dense").to_numpy().astype(np.int64)
        first_suffix_idx = (np.cumsum(n_suffixes) - n_suffixes)[
            parse.indices.to_numpy()
        ]
        return ranks[first_suffix_idx[phrase_idx] + starts]

    def _sort_parse(self, suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the inverse suffix array of the parse and its longest common prefix (LCP) array, in bytes.

        Because phrases are prefix-free, rank sequences sort in the same order as the bytes they encode.
        """
        ranks, bounds = self.parse(pa.array(suffixes, pa.binary()))
        big_endian = ranks.astype(">u4")
        order = pc.sort_indices(
            split_at_offsets(big_endian.tobytes(), bounds * big_endian.itemsize)
        ).to_numpy()
        padded = (
            np.array(suffixes, f"S{self.depth}")[order]
            .view(np.uint8)
            .reshape(-1, self.depth)
        )
        lengths = np.fromiter(map(len, suffixes), np.int64)[order]
        padded_lcp = np.logical_and.accumulate(padded[1:] == padded[:-1], axis=1).sum(
            axis=1
        )
        return np.argsort(order), np.append(
            0, np.minimum.reduce([padded_lcp, lengths[1:], lengths[:-1]])
        )


def slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [
            data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ],
        pa.binary(),
    )
