"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Pieces are hash-partitioned into shards of a few thousand, enough to fill nearly every sequence. Each shard is
optimised with an island-model genetic algorithm, with one shuffle group per island. After each epoch, an island's
best packing migrates to the next island. The search uses only lengths and does not shuffle token ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ripplekit.llm.grouping import Island
from ripplekit.llm.texts import (
    iter_chunks,
    split_at_offsets,
    unique_column_name,
    concat_ranges,
    valid_text,
)
from ripplekit.llm.tokens import ENCODING_CHUNK_BYTES, ID_TYPE, encoder_factory
from ripplekit.operators.lineage import materialize_with_count

_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_ISLANDS_SCHEMA = (
    "shard BIGINT, island INT, keys ARRAY<BIGINT>, lengths ARRAY<INT>, packings BINARY"
)
_ISLANDS_PER_TASK = 16


@dataclass(frozen=True)
class EvolutionSettings:
    """Genetic algorithm settings. Each island has ``population`` packings and as many offspring per generation."""

    pieces_per_shard: int = 8192
    islands: int = 3
    epochs: int = 3
    generations_per_epoch: int = 8
    population: int = 6
    seed: int = 0


def tokenize_and_split_documents(
    documents: DataFrame, vocabulary: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only the first piece can be shorter. The result has ``doc_id``, ``piece`` (from 0), ``start`` and ``length``
    within the document, and ``ids`` as bytes of `ID_TYPE`. A null text is treated as empty and yields one piece
    containing the end id. Every row is a document, even if its id is null or duplicated. Other columns are ignored.
    """
    make_encoder = encoder_factory(documents.sparkSession, vocabulary, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder()
        for batch in batches:
            for chunk in iter_chunks(batch, batch["text"], ENCODING_CHUNK_BYTES):
                yield _split_into_pieces(
                    chunk["doc_id"], encoder.encode(chunk["text"]), capacity
                )

    return documents.select(
        col("doc_id").cast("long"), valid_text().alias("text")
    ).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack(
    pieces: DataFrame, capacity: int, settings: EvolutionSettings = EvolutionSettings()
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, keeping each sequence contiguous from 0 and within ``capacity``.

    Every row, including duplicates, is assigned once and keeps its other columns. A ``length`` that is null or not
    between 1 and ``capacity`` raises an error. No shard uses more sequences than best-fit decreasing would.
    """
    key_col = unique_column_name(pieces, "key")
    keyed = pieces.drop("sequence_id", "offset").withColumn(
        key_col, monotonically_increasing_id()
    )
    keyed, n_pieces = materialize_with_count(keyed)
    n_shards = math.ceil(n_pieces / settings.pieces_per_shard) or 1
    n_islands = n_shards * settings.islands
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(n_islands, parallelism), n_islands // _ISLANDS_PER_TASK)

    length_error = raise_error(lit(f"lengths must lie between 1 and {capacity}"))
    length = when(
        col("length").between(1, capacity), col("length").cast("int")
    ).otherwise(length_error)
    items = sort_array(
        collect_list(struct(col(key_col).alias("key"), length.alias("length")))
    )
    shards = keyed.groupBy(pmod(xxhash64(key_col), n_shards).alias("shard")).agg(
        items.alias("items")
    )
    islands = shards.select(
        "shard",
        explode(sequence(lit(0), lit(settings.islands - 1))).alias("island"),
        col("items.key").alias("keys"),
        col("items.length").alias("lengths"),
        lit(b"").alias("packings"),
    )
    for epoch in range(settings.epochs):
        islands = _run_epoch(
            islands.repartition(n_partitions, "shard", "island"),
            epoch,
            capacity,
            settings,
        )
    by_shard = islands.repartition(n_partitions, "shard").groupBy("shard")
    positions = by_shard.applyInPandas(
        lambda pdf: _assign_sequence_positions(pdf, capacity),
        "key LONG, sequence_id LONG, offset LONG",
    )
    return keyed.join(positions.withColumnRenamed("key", key_col), key_col).drop(
        key_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces.ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        pieces.doc_id.alias("doc_ids"),
        pieces.offset.alias("offsets"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    n_tokens = np.diff(token_ids.offsets.to_numpy()).astype(np.int64)
    n_pieces = -(-n_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(token_ids)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    length = np.minimum(end, capacity)
    data = split_at_offsets(
        token_ids.values.to_numpy().astype(ID_TYPE),
        np.append(0, np.cumsum(length)) * ID_TYPE.itemsize,
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        end - length,
        length,
        data.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _run_epoch(
    islands: DataFrame, epoch: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Evolve each island and emit two rows: its population, and its best packing for the next island in the ring."""

    def evolve_island(pdf: pd.DataFrame) -> pd.DataFrame:
        shard, island_id, keys, lengths, _ = pdf.iloc[0]
        island = Island(lengths, capacity, (settings.seed, shard, island_id, epoch))
        population = island.evolve(
            _deserialize_packings(pdf),
            settings.population,
            settings.generations_per_epoch,
        )
        assignments = [
            (island_id, np.stack(population)),
            ((island_id + 1) % settings.islands, population[0]),
        ]
        output_rows = [
            (shard, target, keys, lengths, packings.tobytes())
            for target, packings in assignments
        ]
        return pd.DataFrame(output_rows, columns=pdf.columns)

    return islands.groupBy("shard", "island").applyInPandas(
        evolve_island, _ISLANDS_SCHEMA
    )


def _deserialize_packings(pdf: pd.DataFrame) -> list[np.ndarray]:
    """Deserialize packings from rows of one shard, in an order independent of the input row order."""
    packings = np.frombuffer(b"".join(sorted(pdf["packings"])), np.int32)
    return list(packings.reshape(-1, len(pdf["lengths"].iloc[0])))


def _assign_sequence_positions(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Assign sequence ids and offsets from a shard's best packing. A sequence's id is the key of its first piece."""
    keys = pdf["keys"].iloc[0]
    lengths = pdf["lengths"].iloc[0]
    best_packing = min(_deserialize_packings(pdf), key=Island(lengths, capacity).cost)
    by_bin = pd.DataFrame({"key": keys, "length": lengths}).groupby(best_packing)
    offsets = by_bin["length"].cumsum() - lengths
    return pd.DataFrame(
        {
            "key": keys,
            "sequence_id": by_bin["key"].transform("first"),
            "offset": offsets,
        }
    )
