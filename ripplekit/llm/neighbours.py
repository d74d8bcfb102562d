"""Approximate nearest neighbours by inner product, over balanced posting lists (Chen et al., 2021).

Only the centroids are held in memory. A vector is assigned to its nearest cluster and, if it lies on a boundary,
replicated to others that are nearly as close. A query probes the lists whose centroid distances are within a given
ratio of the smallest. That ratio is tuned on a query sample against brute force, so recall does not depend on how
well the data cluster. Queries and postings are cogrouped in tiles of bounded size, and neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ripplekit.functions.draws import uniform
from ripplekit.llm.centroids import CentroidGraph, fit_balanced_centroids
from ripplekit.llm.stages import materialize_stage
from ripplekit.operators.lineage import tidy
from ripplekit.operators.ordering import top_k

_MATCHES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_BEAM_WIDTH = 16
_POSTINGS_PER_TILE = 4096
_QUERIES_PER_TILE = 1024
_TILES_PER_TASK = 64


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters and the target recall for tuning.

    Centroids are fitted on at most ``sample_values`` values (vector count times dimension). When the list count is
    capped by ``max_lists`` or the sample size, lists grow longer than ``list_size``. A vector gets up to
    ``max_replicas`` postings, within ``boundary_ratio`` of the distance to its nearest centroid.
    """

    list_size: int = 256
    max_lists: int = 8192
    sample_values: int = 2**23
    max_replicas: int = 4
    boundary_ratio: float = 1.1
    target_recall: float = 0.97
    tuning_queries: int = 256


@tidy
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` matches by inner product as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, ties
    go to the smaller id, and scores are exact in double precision. Rows are dropped if the id is null or the vector
    is null, all zero or has a null or non-finite component. Ids are deduplicated by keeping the greatest vector,
    and shorter vectors are zero-padded.
    """
    # Among identical vectors, only the k + 1 with the smallest ids can appear in any result.
    candidates = materialize_stage(
        top_k(_get_valid_vectors(vectors), k + 1, ["id"], within=["vector"]).drop(
            "place"
        )
    )
    queries = materialize_stage(
        _get_valid_vectors(queries).withColumn("floor", lit(-math.inf))
    )
    if candidates.isEmpty() or queries.isEmpty():
        return _rank_matches(
            vectors.sparkSession.createDataFrame([], _MATCHES_SCHEMA), k
        )
    index = _Index.build(candidates, settings)
    width, ratio = index.tune(candidates, queries, k, settings)

    # The k-th score in a query's nearest list is a lower bound, used to prune matches from the other lists.
    min_scores = index.search(queries, k, _BEAM_WIDTH, 1.0).where(col("rank") == k)
    min_scores = min_scores.select(col("query_id").alias("id"), "score")
    bounded_queries = queries.join(min_scores, "id", "left").select(
        "id", "vector", coalesce("score", "floor").alias("floor")
    )
    return index.filled_up(
        materialize_stage(index.search(bounded_queries, k, width, ratio)), queries, k
    )


@dataclass(frozen=True)
class _Router:
    """Routes vectors to posting lists.

    Data vectors are scaled into the unit ball and mapped onto the unit sphere with an extra coordinate. Queries
    have zero in that coordinate, so their nearest points have the largest inner products.
    """

    dimension: int
    largest_norm: float
    graph: CentroidGraph | None = None

    def data_points(self, vectors: pa.Array) -> np.ndarray:
        scaled = _to_matrix(vectors, self.dimension) / self.largest_norm
        extra_coordinate = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return np.column_stack([scaled, extra_coordinate]).astype(np.float32)

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        matrix = _to_matrix(vectors, self.dimension)
        norms = np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
        )
        return np.pad(matrix / norms, [(0, 0), (0, 1)]).astype(np.float32)

    def lists_and_ratios(
        self, points: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest posting lists, and their distances as ratios of the smallest."""
        list_ids, distances = self.graph.nearest(points, max(width, _BEAM_WIDTH))
        distances = np.maximum(distances[:, :width], np.finfo(np.float32).eps)
        return list_ids[:, :width], distances / distances[:, :1]

    def lists(self, width: int, ratio: float, *, for_queries: bool) -> Column:
        """Return a column of up to ``width`` list ids nearest to ``vector``, filtered by distance ``ratio``."""
        to_points = self.query_points if for_queries else self.data_points

        def select_lists(vectors: pa.Array) -> pa.Array:
            list_ids, ratios = self.lists_and_ratios(to_points(vectors), width)
            within_ratio = ratios <= ratio
            return pa.ListArray.from_arrays(
                np.append(0, np.cumsum(within_ratio.sum(axis=1))),
                list_ids[within_ratio],
            )

        return arrow_udf(select_lists, "ARRAY<BIGINT>")("vector")


@dataclass(frozen=True)
class _Index:
    router: _Router
    postings: DataFrame

    @classmethod
    def build(cls, candidates: DataFrame, settings: IndexSettings) -> _Index:
        norm = aggregate("vector", lit(0.0), hypot)
        n_vectors, dimension, largest_norm = candidates.agg(
            count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        sample = _sample(
            candidates, n_vectors, max(1, settings.sample_values // dimension)
        )
        points = _Router(dimension, largest_norm).data_points(sample["vector"])
        n_lists = min(
            math.ceil(n_vectors / settings.list_size),
            settings.max_lists,
            math.ceil(len(points) / 8),
        )
        router = _Router(
            dimension,
            largest_norm,
            CentroidGraph.of(fit_balanced_centroids(points, n_lists)),
        )
        list_ids = router.lists(
            settings.max_replicas, settings.boundary_ratio, for_queries=False
        )
        return cls(router, _explode_lists(candidates, list_ids))

    def tune(
        self, candidates: DataFrame, queries: DataFrame, k: int, settings: IndexSettings
    ) -> tuple[int, float]:
        """Find the smallest beam width, then the smallest ratio, that reach the target recall on sampled queries."""
        sample = _sample(queries, queries.count(), settings.tuning_queries)
        dimension = self.router.dimension

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k_matches(
                    sample, pa.table(batch), k, dimension
                ).to_batches()

        ground_truth = broadcast(
            _rank_matches(candidates.mapInArrow(search_brute_force, _MATCHES_SCHEMA), k)
        )
        true_postings = (
            self.postings.join(ground_truth, col("id") == col("vec_id"))
            .select("query_id", "id", "list")
            .toPandas()
        )
        query_idx = pd.Index(sample["id"].to_numpy()).get_indexer(
            true_postings["query_id"]
        )
        points = self.router.query_points(sample["vector"])
        n_lists = len(self.router.graph.centroids)
        width = _BEAM_WIDTH
        while len(true_postings):
            ratios = np.full((len(points), n_lists), np.inf)
            np.put_along_axis(
                ratios, *self.router.lists_and_ratios(points, width), axis=1
            )
            min_ratios = (
                true_postings.assign(ratio=ratios[query_idx, true_postings["list"]])
                .groupby(["query_id", "id"])["ratio"]
                .min()
            )
            if np.isfinite(
                ratio := np.quantile(
                    min_ratios, settings.target_recall, method="higher"
                )
            ):
                return width, float(ratio)
            width *= 2
        return width, math.inf

    def search(self, queries: DataFrame, k: int, width: int, ratio: float) -> DataFrame:
        """Find each query's top ``k`` matches, salting postings into pages and queries into blocks to limit skew."""
        probes = _explode_lists(
            queries, self.router.lists(width, ratio, for_queries=True)
        )
        dimension = self.router.dimension
        page_counts = self.postings.groupBy("list").agg(
            ceil(count("*") / _POSTINGS_PER_TILE).alias("page")
        )
        block_counts = probes.groupBy("list").agg(
            ceil(count("*") / _QUERIES_PER_TILE).alias("block")
        )
        tile_counts = broadcast(
            materialize_stage(page_counts.join(block_counts, "list"))
        )  # At most max_lists rows.
        n_tiles = tile_counts.select(F.sum(col("page") * col("block"))).first()[0]
        n_partitions = max(
            min(n_tiles, queries.sparkSession.sparkContext.defaultParallelism),
            n_tiles // _TILES_PER_TASK,
        )

        def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
            df = df.join(tile_counts, "list").withColumn(
                salt_col, pmod(xxhash64("id"), col(salt_col))
            )
            df = df.withColumn(
                replica_col, explode(sequence(lit(0), col(replica_col) - 1))
            )
            return df.repartition(n_partitions, "list", "page", "block").groupBy(
                "list", "page", "block"
            )

        tiles = group_by_tile(probes, "block", "page").cogroup(
            group_by_tile(self.postings, "page", "block")
        )
        return _rank_matches(
            tiles.applyInArrow(
                lambda block, page: _find_top_k_matches(block, page, k, dimension),
                _MATCHES_SCHEMA,
            ),
            k,
        )

    def filled_up(self, matches: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Retry queries that have fewer than ``k`` matches, probing progressively more lists without pruning."""
        width = 1
        while width < len(self.router.graph.centroids):
            complete_ids = matches.where(col("rank") == k).select(
                col("query_id").alias("id")
            )
            if (incomplete := queries.join(complete_ids, "id", "left_anti")).isEmpty():
                break
            width *= _BEAM_WIDTH
            matches = materialize_stage(
                _rank_matches(
                    matches.union(self.search(incomplete, k, width, math.inf)).drop(
                        "rank"
                    ),
                    k,
                )
            )
        return matches


def _explode_lists(df: DataFrame, list_ids: Column) -> DataFrame:
    return materialize_stage(df.withColumn("list", list_ids)).withColumn(
        "list", explode("list")
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.max("embedding").alias("vector")
    )


def _sample(df: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Sample at most ``size`` rows by hash of the id. Large tables are prefiltered to keep the sort small."""
    sample_key = uniform("id", 0, "vector sample")
    return (
        df.where(sample_key * n_rows < 2 * size + 50)
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dimension``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimension]


def _find_top_k_matches(
    queries: pa.Table, candidates: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return each query's top ``k`` candidates that meet its minimum score (``floor``).

    A matrix product shortlists the candidates. Its rounding error depends on the tile, so scores are then
    recomputed in component order. This makes identical vectors tie exactly across tiles.
    """
    left = _to_matrix(queries["vector"], dimension)
    right = _to_matrix(candidates["vector"], dimension)
    query_ids = queries["id"].to_numpy()
    vec_ids = candidates["id"].to_numpy()
    min_scores = queries["floor"].to_numpy()
    approx_scores = np.where(query_ids[:, None] == vec_ids, -np.inf, left @ right.T)
    if len(vec_ids) > k:
        min_scores = np.maximum(
            min_scores, np.partition(approx_scores, -k, axis=1)[:, -k]
        )
    tolerance = (
        4
        * dimension
        * np.finfo(float).eps
        * np.abs(left).sum(axis=1)
        * np.abs(right).max(initial=0)
    )
    rows, columns = np.nonzero(
        (approx_scores >= (min_scores - tolerance)[:, None])
        & (query_ids[:, None] != vec_ids)
    )
    scores = np.zeros(len(rows))
    for query_component, candidate_component in zip(left.T, right.T, strict=True):
        scores += query_component[rows] * candidate_component[columns]
    order = np.lexsort([vec_ids[columns], -scores, rows])
    best = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return pa.table(
        {
            "query_id": query_ids[rows[best]],
            "vec_id": vec_ids[columns[best]],
            "score": scores[best],
        }
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    top_matches = top_k(
        matches.distinct(), k, [desc("score"), "vec_id"], within=["query_id"]
    )
    return top_matches.select("query_id", col("place").alias("rank"), "vec_id", "score")
