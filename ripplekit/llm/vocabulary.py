"""TF-IDF vectors over the terms that discriminate between two labels.

With a full vocabulary, topic dominates similarity, so nearest neighbours share a topic rather than a label.
The vocabulary therefore keeps only terms strongly associated with a label; all other words map to a single
out-of-vocabulary (OOV) term.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log

from ripplekit.llm.texts import Words, iter_chunks, valid_text

# A long word also contributes its prefix as a term, which matches unseen word forms in any language.
STEM_LENGTH = 5

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"

# Feature selection thresholds: the G statistic at p = 0.001, and the odds ratio in favour of label 1.
_MIN_SIGNIFICANCE = 10.8
_MIN_ODDS_RATIO = 15.0


@dataclass(frozen=True)
class SparseVectors:
    """Sparse unit vectors in CSR layout. Vector ``i`` holds the entries from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> SparseVectors:
        """Build vectors from the list columns ``terms`` and ``weights``."""
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(table["terms"]).to_numpy())
        )
        return cls(
            offsets,
            *(pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.bounds[number], self.bounds[number + 1])
        return self.terms[entries], self.weights[entries]

    def map(self, func: Callable[[np.ndarray, np.ndarray], object]) -> list:
        """Apply ``func`` to each vector. Results are memoized, as most texts are entirely OOV and share one vector."""
        cache, results = {}, []
        for i in range(len(self)):
            terms, weights = self[i]
            if (key := (terms.tobytes(), weights.tobytes())) not in cache:
                cache[key] = func(terms, weights)
            results.append(cache[key])
        return results


@dataclass(frozen=True)
class Vocabulary:
    """Terms and their IDF weights. Stems end in ``*``, and term id ``len(terms)`` represents all OOV words."""

    terms: pa.Array
    idf: np.ndarray

    @classmethod
    def learn(cls, examples: DataFrame, max_terms: int | None = None) -> Vocabulary:
        """Select terms by odds ratio and G-test on distinct (text, label) rows, keeping the top ``max_terms`` by G."""
        n_by_label = examples.select(
            *(count_if(col("label") == label) for label in (0, 1))
        ).first()
        counts = examples.mapInArrow(
            _count_by_label, "term STRING, n_negative BIGINT, n_positive BIGINT"
        )
        counts = counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in ("n_negative", "n_positive"))
        )
        present = [col("n_negative"), col("n_positive")]
        absent = [
            total - count for total, count in zip(n_by_label, present, strict=True)
        ]
        odds_ratio = (
            (present[1] + 0.5)
            * (absent[0] + 0.5)
            / ((present[0] + 0.5) * (absent[1] + 0.5))
        )
        candidates = counts.filter(odds_ratio >= _MIN_ODDS_RATIO).withColumn(
            "g", _g_statistic(present, absent)
        )
        significant = (
            candidates.filter(col("g") >= _MIN_SIGNIFICANCE)
            .select("term", "g")
            .toArrow()
        )
        ranked = significant.sort_by(
            [("g", "descending"), ("term", "ascending")]
        ).slice(0, max_terms)
        terms = ranked["term"].combine_chunks().cast(pa.large_string())
        return cls(terms, np.ones(len(terms) + 1))

    def weighted_by(self, documents: DataFrame) -> Vocabulary:
        """Return a copy with smoothed IDF weights computed over all ``documents``."""

        def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(self.idf) + 1, np.int64)
            for batch in batches:
                for texts in iter_chunks(batch["text"], batch["text"]):
                    counts += np.append(
                        np.bincount(self.vectors(texts).terms, minlength=len(self.idf)),
                        len(texts),
                    )
            yield pa.record_batch(
                {"slot": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        totals = np.zeros(len(self.idf) + 1)
        partial_counts = documents.select(valid_text().alias("text")).mapInArrow(
            count_docs, "slot BIGINT, n BIGINT"
        )
        for slot, total in partial_counts.groupBy("slot").sum("n").collect():
            totals[slot] = total
        doc_frequencies = totals[:-1]
        n_documents = totals[-1]
        return replace(self, idf=np.log1p((1 + n_documents) / (1 + doc_frequencies)))

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalized vectors weighted by (1 + log(count)) * IDF. A text without words has an empty vector."""
        words = _words(texts)
        oov_id = len(self.terms)
        text_indices = words.text_of_word
        term_ids = np.stack(
            [
                pc.index_in(form, self.terms).fill_null(-1).to_numpy()
                for form in _get_words_and_stems(words)
            ]
        )
        term_ids[0, (term_ids < 0).all(axis=0)] = oov_id
        pair_keys = [
            (text_indices * len(self.idf) + terms)[terms >= 0]
            for terms in term_ids.take(words.codes, axis=1)
        ]
        pair_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        rows, terms = np.divmod(pair_keys, len(self.idf))
        weights = (1 + np.log(counts)) * self.idf[terms]
        norms = np.sqrt(np.bincount(rows, weights**2))
        return SparseVectors(
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            terms,
            weights / norms[rows],
        )


def _words(texts: pa.Array) -> Words:
    return Words.split(
        pc.utf8_lower(pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")),
        _ASCII_SEPARATORS,
    )


def _get_words_and_stems(words: Words) -> tuple[pa.Array, pa.Array]:
    """Return the distinct words and their stems. The stem is null for words of at most `STEM_LENGTH` characters."""
    distinct_words = words.distinct.view(pa.large_string())
    stems = pc.utf8_replace_slice(distinct_words, STEM_LENGTH, 2**31, "*")
    return distinct_words, pc.if_else(
        pc.greater(pc.utf8_length(distinct_words), STEM_LENGTH), stems, None
    )


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by label, one batch per chunk."""
    for batch in batches:
        for chunk in iter_chunks(batch, batch["text"]):
            words = _words(chunk["text"])
            labels = chunk["label"].to_numpy()
            for form in map(pc.dictionary_encode, _get_words_and_stems(words)):
                terms = (
                    form.indices.fill_null(-1).to_numpy().astype(np.int64)[words.codes]
                )
                pair_keys, _ = np.unique(
                    (terms * len(chunk) + words.text_of_word)[terms >= 0],
                    return_counts=True,
                )
                terms, rows = np.divmod(pair_keys, len(chunk))
                counts = np.bincount(
                    2 * terms + labels[rows], minlength=2 * len(form.dictionary)
                )
                columns = [form.dictionary.cast(pa.string()), counts[::2], counts[1::2]]
                yield pa.record_batch(columns, ["term", "n_negative", "n_positive"])


def _g_statistic(present: list[Column], absent: list[Column]) -> Column:
    """Compute the G (likelihood-ratio) statistic of a 2x2 contingency table."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(coalesce(count * log(count), lit(0.0)) for count in counts)

    label_totals = [a + b for a, b in zip(present, absent, strict=True)]
    marginal_terms = sum_xlogx(sum(present), sum(absent)) + sum_xlogx(*label_totals)
    return 2 * (
        sum_xlogx(*present, *absent) - marginal_terms + sum_xlogx(sum(label_totals))
    )
