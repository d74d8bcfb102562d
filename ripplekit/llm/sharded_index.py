"""Exact top-k search over sparse vectors, sharded to bound the memory used by each task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from ripplekit.llm.block_max import BlockMaxIndex
from ripplekit.llm.vocabulary import SparseVectors
from ripplekit.operators.lineage import materialize
from ripplekit.sources.folders import UniqueFolder


def build_index(vectors: SparseVectors, n_terms: int) -> BlockMaxIndex:
    vector_ids = np.repeat(np.arange(len(vectors)), np.diff(vectors.bounds))
    return BlockMaxIndex(vector_ids, vectors.terms, vectors.weights, n_terms)


@dataclass(frozen=True)
class ShardedIndex:
    """An index of (shard, entry, terms, weights) rows. Each task indexes and searches one shard for one query tile."""

    entries: DataFrame
    n_shards: int
    n_terms: int
    max_postings: int

    @classmethod
    def write(
        cls, vectors: DataFrame, n_terms: int, max_postings: int, folder: UniqueFolder
    ) -> ShardedIndex:
        """Write (position, terms, weights) rows as shards, assigning entry ids in position order.

        A shard may exceed ``max_postings``, but by less than one vector.
        """
        vector_sizes = (
            vectors.select("position", size("terms")).toArrow().sort_by("position")
        )
        positions, sizes = (
            column.to_numpy().astype(np.int64) for column in vector_sizes.columns
        )
        nonempty_shards, shard_ids = np.unique(
            (np.cumsum(sizes) - sizes) // max_postings, return_inverse=True
        )

        def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entry_ids = np.searchsorted(positions, batch["position"].to_numpy())
                columns = [
                    shard_ids[entry_ids],
                    entry_ids,
                    batch["terms"],
                    batch["weights"],
                ]
                yield pa.record_batch(columns, ["shard", "entry", "terms", "weights"])

        entries = vectors.mapInArrow(
            assign_ids,
            "shard BIGINT, entry BIGINT, terms ARRAY<BIGINT>, weights ARRAY<DOUBLE>",
        )
        return cls(
            materialize(entries, folder), len(nonempty_shards), n_terms, max_postings
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` matches as (query, entries, similarities) for each (query, terms, weights) row.

        ``query`` must be unique. The results are identical to those of an unsharded index.
        """
        n_terms = self.n_terms

        def search_tile(tile: pa.Table, shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("entry")
            index = build_index(SparseVectors.of(shard), n_terms)
            entry_ids = shard["entry"].to_numpy()
            matches = SparseVectors.of(tile).map(
                lambda terms, weights: index.search(terms, weights, k)
            )
            return pa.table(
                {
                    "query": tile["query"],
                    "negated": pa.array(
                        [-similarities for _, similarities in matches],
                        pa.list_(pa.float64()),
                    ),
                    "entry": pa.array(
                        [entry_ids[indices] for indices, _ in matches],
                        pa.list_(pa.int64()),
                    ),
                }
            )

        query_load = queries.select(F.sum(size("terms") + k)).first()[0] or 0
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_tiles = max(
            math.ceil(query_load / self.max_postings),
            math.ceil(parallelism / self.n_shards),
        )
        tiles = queries.withColumn("tile", pmod(xxhash64("query"), lit(n_tiles)))
        tiles = tiles.select(
            _explode_range(self.n_shards).alias("shard"),
            "tile",
            "query",
            "terms",
            "weights",
        )
        shards = self.entries.select(
            "shard", _explode_range(n_tiles).alias("tile"), "entry", "terms", "weights"
        )
        # toDF assigns new attribute ids to avoid an ambiguous self-join when the queries are the entries themselves.
        cogrouped = tiles.groupBy("shard", "tile").cogroup(
            shards.toDF(*shards.columns).groupBy("shard", "tile")
        )
        schema = f"query {dict(queries.dtypes)['query']}, negated ARRAY<DOUBLE>, entry ARRAY<BIGINT>"
        top_k = F.slice(
            sort_array(flatten(collect_list(arrays_zip("negated", "entry")))), 1, k
        )
        merged = (
            cogrouped.applyInArrow(search_tile, schema)
            .groupBy("query")
            .agg(top_k.alias("best"))
        )
        similarities = transform("best.negated", lambda negated: -negated)
        return merged.select(
            "query",
            col("best.entry").alias("entries"),
            similarities.alias("similarities"),
        )


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n - 1)))
