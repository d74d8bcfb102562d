"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    sha2,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ripplekit.functions.draws import uniform
from ripplekit.llm.block_max import BlockMaxIndex
from ripplekit.llm.sharded_index import ShardedIndex, build_index
from ripplekit.llm.stages import materialize_stage
from ripplekit.llm.texts import (
    iter_chunks,
    unique_column_name,
    map_chunks,
    valid_text,
    with_struct_fields,
)
from ripplekit.llm.vocabulary import SparseVectors, Vocabulary
from ripplekit.operators.lineage import (
    materialize,
    create_scratch_folder,
    scratch_space,
    tidy,
)
from ripplekit.operators.skew import salted_join

_PREDICTION_SCHEMA = "score DOUBLE, evidence ARRAY<STRUCT<example_id: BIGINT, similarity: DOUBLE, toxic_share: DOUBLE>>"
_VOTES_SCHEMA = "vote DOUBLE, label BIGINT, n BIGINT"

# Votes are weighted by 1 / (cosine distance + _SMOOTHING), so an exact match does not outweigh all other neighbours.
_SMOOTHING = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ModelLimits:
    """Size limits for the model.

    An index larger than ``max_postings`` is sharded across tasks, which does not affect results. All discriminative
    terms are kept unless ``max_terms`` limits them to the most significant.
    """

    max_examples: int = 200_000
    max_terms: int | None = None
    max_postings: int = 2_000_000


@dataclass(frozen=True)
class NeighbourScorer:
    """Converts the nearest entries to a prediction inside a task, regardless of which index returned them."""

    example_ids: np.ndarray
    counts: np.ndarray
    neighbours: int
    slope: float
    intercept: float

    def vote(
        self, entries: np.ndarray, similarities: np.ndarray, counts: np.ndarray
    ) -> tuple[float, list[tuple]]:
        """Return the neighbours' weighted toxic share and evidence. Duplicates at the cutoff split the votes left."""
        sizes = counts.sum(axis=1)
        votes = np.diff(np.minimum(np.cumsum(sizes), self.neighbours), prepend=0)
        entries, similarities, counts, votes = (
            values[votes > 0] for values in (entries, similarities, counts, votes)
        )
        shares = counts[:, 1] / counts.sum(axis=1)
        weights = votes / (1 - similarities + _SMOOTHING)
        evidence = list(
            zip(
                self.example_ids[entries].tolist(),
                similarities.tolist(),
                shares.tolist(),
                strict=True,
            )
        )
        return weights @ shares / weights.sum() if evidence else 0.0, evidence

    def verdict(
        self, entries: np.ndarray, similarities: np.ndarray
    ) -> tuple[float, list[tuple]]:
        vote, evidence = self.vote(entries, similarities, self.counts[entries])
        return float(_logistic(self.slope * vote + self.intercept)), evidence


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with a logistic calibration that maps their weighted vote to a probability.

    Examples with identical vectors are deduplicated into one entry, with their minimum id and per-label ``counts``.
    """

    vocabulary: Vocabulary
    index: BlockMaxIndex | ShardedIndex
    example_ids: np.ndarray
    counts: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -np.inf

    @property
    def jury(self) -> NeighbourScorer:
        return NeighbourScorer(
            self.example_ids, self.counts, self.neighbours, self.slope, self.intercept
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score`` (the probability of being toxic) and ``evidence`` (the examples that voted).

        Only ``text`` is used. A null, empty or wordless text has no neighbours and gets the lowest score.
        """
        pred_col = unique_column_name(documents, "verdict")
        return with_struct_fields(
            self._with_verdict(documents, pred_col), col(pred_col)
        ).drop(pred_col)

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below ``threshold``, with their columns unchanged."""
        pred_col = unique_column_name(documents, "verdict")
        return (
            self._with_verdict(documents, pred_col)
            .where(col(pred_col).score < threshold)
            .drop(pred_col)
        )

    def _with_verdict(self, documents: DataFrame, output_col: str) -> DataFrame:
        if isinstance(self.index, BlockMaxIndex):
            return documents.withColumn(output_col, self._judge_in_place())
        join_key = unique_column_name(documents, "digest")
        digest = sha2(valid_text(), 256)
        predictions = self._judge_in_shards(
            documents.select(digest.alias("query"), valid_text().alias("text"))
        )
        predictions = predictions.select(
            col("query").alias(join_key), col("verdict").alias(output_col)
        )
        return salted_join(
            documents.withColumn(join_key, digest), predictions, join_key, "left"
        ).drop(join_key)

    def _judge_in_place(self) -> Column:
        vocabulary = self.vocabulary
        index = self.index
        scorer = self.jury

        def predict(texts: pa.Array) -> list[tuple[float, list[tuple]]]:
            return vocabulary.vectors(texts).map(
                lambda *vec: scorer.verdict(*index.search(*vec, scorer.neighbours))
            )

        return map_chunks(lambda: predict, _PREDICTION_SCHEMA, valid_text())

    @tidy
    def _judge_in_shards(self, texts: DataFrame) -> DataFrame:
        """Return one (query, verdict) row per distinct (query, text), using the sharded index."""
        scorer = self.jury
        pred_type = DataType.fromDDL(_PREDICTION_SCHEMA)
        arrow_type = to_arrow_type(pred_type)

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                predictions = [
                    scorer.verdict(entries, similarities)
                    for _, entries, similarities in _iter_search_results(batch)
                ]
                yield pa.record_batch(
                    {
                        "query": batch["query"],
                        "verdict": pa.array(predictions, arrow_type),
                    }
                )

        queries = materialize_stage(
            _vectorize(texts, self.vocabulary).dropDuplicates(["query"])
        )
        results = self.index.search(queries, self.neighbours)
        return materialize_stage(
            results.mapInArrow(
                predict, f"query STRING, verdict {pred_type.simpleString()}"
            )
        )


def fit_model(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 9,
    limits: ModelLimits = ModelLimits(),
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Above ``limits.max_examples``, examples are sampled by id hash; IDF is always computed over all documents.
    Null ids and other labels are ignored, an id with conflicting labels is toxic, and every row with a labelled
    id is an example. If there are no discriminative terms (e.g. with no toxic examples), every score is 0.

    Duplicate texts count once per label in feature selection, but each one votes. An index larger than
    ``limits.max_postings`` is stored as scratch data, so use the model inside the `scratch_space` it was fitted in.
    """
    index_folder = create_scratch_folder(documents.sparkSession)
    with scratch_space():
        sampled_labels = broadcast(materialize(_sample(labels, limits.max_examples)))
        texts = documents.select(col("doc_id").cast("long"), valid_text().alias("text"))
        grouped_texts = texts.join(sampled_labels, "doc_id").groupBy("text", "label")
        examples = materialize_stage(
            grouped_texts.agg(F.min("doc_id").alias("id"), count("*").alias("n_copies"))
        )
        vocabulary = Vocabulary.learn(examples, limits.max_terms).weighted_by(documents)
        entries = materialize(_deduplicate_examples(examples, vocabulary))
        metadata = (
            entries.select("position", "id", "counts", size("terms").alias("size"))
            .toArrow()
            .sort_by("position")
        )
        if metadata["size"].to_numpy().sum() <= limits.max_postings:
            vectors = SparseVectors.of(entries.toArrow().sort_by("position"))
            index = build_index(vectors, len(vocabulary.idf))
        else:
            vectors, index = None, ShardedIndex.write(
                entries, len(vocabulary.idf), limits.max_postings, index_folder
            )
    counts = pc.list_flatten(metadata["counts"]).to_numpy().reshape(-1, 2)
    model = ToxicityModel(
        vocabulary, index, metadata["id"].to_numpy(), counts, neighbours
    )
    return (
        _calibrate(documents.sparkSession, model, vectors)
        if len(vocabulary.terms)
        else model
    )


def _calibrate(
    spark: SparkSession, model: ToxicityModel, vectors: SparseVectors | None
) -> ToxicityModel:
    """Calibrate the model on leave-one-out votes. A sharded index stores its own ``vectors``."""
    scorer = model.jury
    index = model.index
    k = model.neighbours + 1

    def leave_one_out(
        results: Iterable[tuple[int, np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        rows = []
        for entry, entries, similarities in results:
            for label in np.flatnonzero(scorer.counts[entry]):
                other_counts = scorer.counts[entries]
                other_counts[entries == entry, label] -= 1
                vote, _ = scorer.vote(entries, similarities, other_counts)
                rows.append(
                    {"vote": vote, "label": label, "n": scorer.counts[entry, label]}
                )
        return pa.RecordBatch.from_pylist(rows)

    def search_and_vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield leave_one_out(
                (entry, *index.search(*vectors[entry], k))
                for entry in batch["id"].to_pylist()
            )

    if isinstance(index, BlockMaxIndex):
        votes = spark.range(len(vectors)).mapInArrow(search_and_vote, _VOTES_SCHEMA)
    else:
        nearest = index.search(index.entries.withColumnRenamed("entry", "query"), k)
        votes = nearest.mapInArrow(
            lambda batches: map(leave_one_out, map(_iter_search_results, batches)),
            _VOTES_SCHEMA,
        )
    slope, intercept = _platt_scaling(
        *(column.to_numpy() for column in votes.toArrow().columns)
    )
    return replace(model, slope=slope, intercept=intercept)


def _iter_search_results(
    batch: pa.RecordBatch,
) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """Yield (query, entries, similarities) for each row of a `ShardedIndex.search` result batch."""
    for query, entries, similarities in zip(*batch.columns, strict=True):
        yield query.as_py(), entries.values.to_numpy(), similarities.values.to_numpy()


def _sample(labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample at most ``max_examples`` (doc_id, label) rows. Large tables are prefiltered to keep the sort small."""
    valid = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int").alias("label")
    )
    valid = (
        valid.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_key = uniform("doc_id", 0, "toxicity example")
    return (
        valid.where(sample_key * valid.count() < 2 * max_examples)
        .orderBy(sample_key)
        .limit(max_examples)
    )


def _vectorize(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``text`` column with the ``terms`` and ``weights`` of its TF-IDF vector."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, batch["text"]):
                vectors, passthrough = vocabulary.vectors(
                    chunk["text"]
                ), chunk.drop_columns("text")
                lists = [
                    pa.ListArray.from_arrays(vectors.bounds, array)
                    for array in (vectors.terms, vectors.weights)
                ]
                yield pa.record_batch(
                    [*passthrough.columns, *lists],
                    [*passthrough.column_names, "terms", "weights"],
                )

    return df.mapInArrow(
        vectorize_batches,
        f"{df.drop('text').schema.toDDL()}, terms ARRAY<BIGINT>, weights ARRAY<DOUBLE>",
    )


def _deduplicate_examples(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return distinct vectors with their minimum id and label counts. ``position`` groups similar ones into blocks."""
    counts = F.array(
        *(
            F.sum(when(col("label") == label, col("n_copies")).otherwise(0))
            for label in (0, 1)
        )
    )
    by_vector = _vectorize(examples, vocabulary).groupBy("terms", "weights")
    deduplicated = by_vector.agg(F.min("id").alias("id"), counts.alias("counts"))
    return deduplicated.orderBy("terms", "weights").withColumn(
        "position", monotonically_increasing_id()
    )


def _platt_scaling(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to smoothed labels (Platt, 1999). Return its non-negative slope and its intercept."""
    n_clean, n_toxic = np.bincount(labels, weights, minlength=2)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones_like(votes)])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = _logistic(features @ coefficients)
        hessian = features.T * (weights * fitted * (1 - fitted)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (weights * (targets - fitted)))[0]
        coefficients += step / max(1.0, np.abs(step).max() / 2)
    if coefficients[0] > 0:
        return float(coefficients[0]), float(coefficients[1])
    base_rate = np.average(targets, weights=weights)
    return 0.0, float(np.log(base_rate / (1 - base_rate)))


def _logistic(value: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(value / 2)) / 2
