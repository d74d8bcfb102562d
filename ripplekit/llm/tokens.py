"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from ripplekit.llm.texts import as_list, concat_texts, split_at_offsets

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Encoding uses larger chunks than other steps because its cost scales with the number of distinct words per chunk.
ENCODING_CHUNK_BYTES = 2**23

# Size limit of each Python worker's word-to-ids cache (about a million words). The cache resets when it is exceeded.
MAX_MEMORY_BYTES = 48 * 2**20
_WORDS_PER_CALL = 128


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# Leading UTF-8 bytes of all whitespace characters, and the punctuation that is split off after an ASCII letter.
_MAY_START_SPACE = _byte_mask([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PUNCTUATION = _byte_mask(b".,:;!?")
_LETTER = _byte_mask(string.ascii_letters.encode())

# The character that represents a space in byte-level vocabularies.
_SPACE_IN_TOKEN = "Ġ"

_PROBE_TEXT = "It's  one of the 12 345 ways,\n\n to  say: (naïve)\u00a0 \u2003世界 !\t e.g. a.b, end?! "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder_factory(
    spark: SparkSession, vocabulary_file: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a factory that tasks call to create an `Encoder`. The file only needs to exist on the driver."""
    tokenizer_json = spark.sparkContext.broadcast(
        Path(vocabulary_file).read_text(encoding="utf-8")
    )
    # Workers keep their copy of a broadcast value between tasks, so later tasks reuse the cache.
    cache = spark.sparkContext.broadcast({})
    return lambda: Encoder(tokenizer_json.value, end_id, cache.value)


def ids_to_bytes(ids: Column | str) -> Column:
    """Serialize an array of token ids as `ID_TYPE` bytes, for checksums and binary files."""

    def convert(id_lists: pa.Array) -> pa.Array:
        offsets = id_lists.offsets.to_numpy().astype(np.int64) * ID_TYPE.itemsize
        return split_at_offsets(
            id_lists.values.to_numpy().astype(ID_TYPE), offsets
        ).cast(pa.binary())

    return arrow_udf(convert, "BINARY")(ids)


class Encoder:
    """Encodes texts like the tokenizer with ``add_special_tokens=False``, and appends ``end_id`` to each.

    Byte-level tokenizers never merge across the space before a word or the punctuation after it, so texts are split
    there and each distinct word is encoded once, which is many times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int, cache: dict[str, pa.Array]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._memory = end_id, cache
        self.by_word = self._encodes_words_apart()

        # Flag word-boundary tokens: word-final ones if the vocabulary has a suffix for them, else word-initial ones.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._marks_word = np.zeros(max(vocab.values()) + 1, bool)
        self._marks_word[
            [
                idx
                for token, idx in vocab.items()
                if (self._suffix or _SPACE_IN_TOKEN) in token
            ]
        ] = 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = concat_texts(texts)
        word_offsets = (
            self._word_bounds(data, text_offsets) if self.by_word else text_offsets
        )
        words = split_at_offsets(data, word_offsets).dictionary_encode()
        ids_by_word = self._encode_distinct(words.dictionary.view(pa.large_string()))
        encoded, id_offsets = concat_texts(ids_by_word.take(words.indices))
        offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize
        )
        ids = np.insert(np.frombuffer(encoded, ID_TYPE), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            (offsets + np.arange(len(offsets))).astype(np.int32), ids.view(np.int32)
        )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word as bytes, using the cache where possible."""
        cached_words = self._memory.get("words", words[:0])
        ids = self._memory.get("ids", self._tokenize([]))
        positions = pc.index_in(cached_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(misses)
        is_plain = pc.and_(
            pc.starts_with(new_words, " "),
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(new_words, 1)),
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self.by_word
        plain_words = new_words.filter(is_plain)
        other_words = new_words.filter(~is_plain)
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            cached_words
        ) + np.arange(len(new_words))
        cached_words = pa.concat_arrays([cached_words, plain_words, other_words])
        ids = pa.concat_arrays(
            [
                ids,
                self._tokenize_plain(plain_words),
                self._tokenize(as_list(other_words)),
            ]
        )

        encoded = ids.take(cache_indices)
        fits_cache = cached_words.nbytes + ids.nbytes <= MAX_MEMORY_BYTES
        self._memory.update(
            {"words": cached_words, "ids": ids}
            if fits_cache
            else {"words": words, "ids": encoded}
        )
        return encoded

    def _tokenize(self, texts: list[str], per_call: int = _WORDS_PER_CALL) -> pa.Array:
        chunks = (
            texts[start : start + per_call] for start in range(0, len(texts), per_call)
        )
        batches = (
            self._tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in chunks
        )
        encoded = [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for encoding in chain.from_iterable(batches)
        ]
        return pa.array(encoded, pa.large_binary())

    def _tokenize_plain(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed alphabetic words together to halve the cost, then split at word-boundary tokens."""
        data, offsets = concat_texts(words)
        chunks = [
            data[start:end].decode()
            for start, end in pairwise([*offsets[:-1:_WORDS_PER_CALL], len(data)])
        ]
        encoded, _ = concat_texts(self._tokenize(chunks, per_call=1))
        boundary_offsets = (
            np.flatnonzero(self._marks_word[np.frombuffer(encoded, ID_TYPE)])
            * ID_TYPE.itemsize
        )
        if len(boundary_offsets) != len(words):
            return self._tokenize(as_list(words))
        if self._suffix:
            return split_at_offsets(
                encoded, np.append(0, boundary_offsets + ID_TYPE.itemsize)
            )
        return split_at_offsets(encoded, np.append(boundary_offsets, len(encoded)))

    def _encodes_words_apart(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        ):
            return False
        probe = _PROBE_TEXT.encode()
        words = split_at_offsets(
            probe, self._word_bounds(probe, np.array([0, len(probe)]))
        ).cast(pa.string())
        ids_match = [b"".join(as_list(self._tokenize(as_list(words))))] == as_list(
            self._tokenize([_PROBE_TEXT])
        )
        return ids_match and "ByteLevel" in repr(self._tokenizer.pre_tokenizer)

    @staticmethod
    def _word_bounds(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return offsets of text boundaries, spaces not before possible whitespace, and punctuation after a letter."""
        byte_values = np.frombuffer(data, np.uint8)
        spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
        punctuation = np.flatnonzero(
            np.frombuffer(data.translate(_PUNCTUATION.tobytes()), bool)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~_MAY_START_SPACE[byte_values[spaces + 1]]]] = True
        is_boundary[punctuation[_LETTER[byte_values[punctuation - 1]]]] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)
