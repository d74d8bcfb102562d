"""Array-backed edges for iterative algorithms that only propagate weighted sums over a large graph.

Nodes are partitioned into *shards*, one per task. A message from one shard to another is a fixed list of *slots*, so
an iteration shuffles raw values, without ids or row headers, and needs no hash table. A slot normally holds a shard's
partial sum for one destination. For a *hot* (high-degree) source, flagged by ``is_busy``, it holds the source's own
value, and the edges are stored with their destinations to avoid skew. Reverse propagation reuses the same slots.

Shards are stored in an RDD because each iteration reads the previous one twice, which would double the size of a
DataFrame query plan every time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    pmod,
    when,
    xxhash64,
)

from ripplekit.operators.graph.model import ENDPOINT_COLUMNS
from ripplekit.operators.lineage import materialize
from ripplekit.operators.skew import salted_join
from ripplekit.session import freeze_gc_objects, partitions_for

# Below this many edges, packing costs more than it saves.
MIN_PACKED_LINKS = 250_000

# A node is hot if its edge count exceeds this value times the number of shards.
_HOT_LINKS_PER_SHARD = 16

_DENSE_LINKS_PER_NODE = 8

# Arrays are smaller than rows, so one shard can hold the edges of this many tasks. Fewer shards need fewer slots.
_TASKS_PER_SHARD = 2

# A record is (shard, (tag, payload)), and a received message is tagged with the sending shard. Functions that take
# `held` get one shard's records as a {tag: payload} dict. Payloads are plain tuples, since unpickling a custom class
# would require this package to be installed on the executors.
_SOURCES = "_sources"
_TARGETS = "_targets"
_VECTOR = "_vector"
_TOTALS = "_totals"
_SENT = "_sent"
_LINKS = "_links"
_SLOTS = "_slots"
_POOL = "_pool"
_RESIDUAL = "_residual"


class _Vector(NamedTuple):
    """One shard's sorted node ids and their values."""

    nodes: np.ndarray
    values: np.ndarray

    def at(self, nodes: np.ndarray) -> np.ndarray:
        """Look up the values of ``nodes``, returning 0 for missing nodes."""
        if np.array_equal(nodes, self.nodes):
            return self.values
        if not len(self.nodes):
            return np.zeros(len(nodes))
        indices = np.minimum(np.searchsorted(self.nodes, nodes), len(self.nodes) - 1)
        return np.where(self.nodes[indices] == nodes, self.values[indices], 0.0)


_EMPTY_VECTOR = _Vector(np.empty(0, np.int64), np.empty(0))


class _EndpointMatrix(NamedTuple):
    """A sparse matrix mapping one shard's source or target ``nodes`` to its slots.

    Entries are sorted by slot. The slots shared with shard ``peers[i]`` start at offset ``bounds[i]``. Every
    iteration rereads the matrix, so integers are downcast and repeated weights are dictionary-encoded.
    """

    nodes: np.ndarray
    node_of_entry: np.ndarray
    slot_sizes: np.ndarray
    weights: np.ndarray
    weight_of_entry: np.ndarray | None
    peers: list[int]
    bounds: list[int]

    def spread(
        self, vector: _Vector, short: bool = False
    ) -> Iterator[tuple[int, bytes]]:
        """Build the serialized message for each peer, in single precision if ``short`` is set."""
        slots = self._weighted(vector.at(self.nodes).take(self.node_of_entry))
        if len(slots) > len(self.slot_sizes):
            slots = np.add.reduceat(
                slots, np.cumsum(self.slot_sizes, dtype=np.intp) - self.slot_sizes
            )
        encode = _to_float32_bytes if short else _to_bytes
        return zip(
            self.peers, map(encode, np.split(slots, self.bounds[1:])), strict=True
        )

    def gather(self, messages: dict, short: bool = False) -> _Vector:
        """Aggregate the messages from all peers into a weighted sum per node."""
        decode = _from_float32_bytes if short else _from_bytes
        terms = np.concatenate([decode(messages[peer]) for peer in self.peers])
        if len(terms) < len(self.node_of_entry):
            terms = np.repeat(terms, self.slot_sizes)
        return _Vector(
            self.nodes, np.bincount(self.node_of_entry, self._weighted(terms))
        )

    def _weighted(self, terms: np.ndarray) -> np.ndarray:
        terms *= (
            self.weights
            if self.weight_of_entry is None
            else self.weights.take(self.weight_of_entry)
        )
        return terms


class _TeleportPool(NamedTuple):
    """Teleport parameters for all ``nodes`` of a shard.

    ``leaks`` is the fraction of each node's value that teleports, and ``shares`` is the fraction of the total
    teleported mass that each node receives.
    """

    nodes: np.ndarray
    leaks: np.ndarray
    shares: np.ndarray
    damping: float


@dataclass(frozen=True)
class LazyVector:
    """A lazily evaluated vector: ``read`` computes a shard's slice from the tagged records of ``inputs``."""

    inputs: tuple[RDD, ...]
    read: Callable[[dict], _Vector]

    def apply(
        self, compute: Callable[[int, _Vector, dict], Iterable], *extra_inputs: RDD
    ) -> RDD:
        """Apply ``compute`` to each shard's id, vector slice and records, including those from ``extra_inputs``."""
        inputs = list(dict.fromkeys((*self.inputs, *extra_inputs)))
        combined = inputs[0].context.union(inputs)
        return combined.mapPartitions(
            partial(_map_shards, self.read, compute), preservesPartitioning=True
        )


@dataclass(frozen=True)
class PackedLinks:
    """Edges packed into cached shards. A lost shard is recomputed deterministically."""

    spark: SparkSession
    n_shards: int
    ends: dict[str, RDD]
    pool: RDD | None = None

    @classmethod
    def of(
        cls,
        links: DataFrame,
        n_shards: int,
        cleanup: ExitStack,
        *,
        as_shares: bool = False,
    ) -> PackedLinks:
        """Pack (src, dst, weight) edges between BIGINT nodes and cache them until ``cleanup`` is closed.

        ``links`` is read twice. Nodes are hash-partitioned unless a ``src_shard`` or ``dst_shard`` column assigns that
        endpoint's shard. Each edge is shuffled once, to the shard that stores it, which then sends its peers their
        shared slots. ``as_shares`` normalizes each source's weights to sum to 1.
        """
        src_shard, dst_shard = (
            (
                col(f"{end}_shard")
                if f"{end}_shard" in links.columns
                else _shard(end, n_shards)
            )
            for end in ENDPOINT_COLUMNS
        )
        weight = col("weight").cast("double")
        is_hot = col("is_busy")
        flagged = _flag_hot_nodes(
            links,
            "src",
            n_shards,
            *([F.sum(weight).alias("out_weight")] if as_shares else []),
        )
        if as_shares:
            # A non-hot source has all its edges in one shard, so its weights are normalized there without a join.
            weight = when(is_hot, weight / col("out_weight")).otherwise(weight)

        def select_local_and_remote(src: Column, dst: Column) -> list[Column]:
            return [when(is_hot, dst).otherwise(src), when(is_hot, src).otherwise(dst)]

        node, slot = select_local_and_remote(*map(col, ENDPOINT_COLUMNS))
        entries = flagged.select(
            *select_local_and_remote(src_shard, dst_shard), is_hot, slot, node, weight
        )
        sharded = _dealt(
            entries.toDF("shard", "peer", "is_busy", "slot", "node", "weight"),
            n_shards,
            _LINKS,
            _identity,
        )
        records = sharded.context.union(
            [sharded, sharded.flatMap(_emit_remote_endpoints).partitionBy(n_shards)]
        )
        endpoints = {
            tag: _persist_rdd(
                records.mapPartitions(
                    partial(_build_shard_endpoints, tag, as_shares),
                    preservesPartitioning=True,
                ),
                cleanup,
            )
            for tag in (_SOURCES, _TARGETS)
        }
        return cls(links.sparkSession, n_shards, endpoints)

    def with_pool(
        self,
        shares: LazyVector,
        damping: float,
        drain_dead_ends: bool,
        cleanup: ExitStack,
    ) -> PackedLinks:
        """Return a copy whose `forwards` propagates damped values and teleports the rest according to ``shares``.

        ``shares`` must include every node. With ``drain_dead_ends``, dangling nodes teleport their entire value.
        Each shard attaches its teleport total to its messages, so teleportation needs no extra edges or shuffle.
        """
        pool = shares.apply(
            partial(_build_pool_record, damping, drain_dead_ends), self.ends[_SOURCES]
        )
        return replace(self, pool=_persist_rdd(pool, cleanup))

    def forwards(
        self, values: LazyVector, cleanup: ExitStack | None = None
    ) -> LazyVector:
        """Compute the weighted sum of source values for each target.

        If ``cleanup`` is given, a shard's messages to itself skip the shuffle and stay cached until it is closed.
        """
        if self.pool is not None:
            return self._send_with_pool(values)
        return self._send(values, _SOURCES, _TARGETS, cleanup)

    def backwards(
        self, values: LazyVector, cleanup: ExitStack | None = None
    ) -> LazyVector:
        """Propagate values like `forwards`, but from targets to sources."""
        return self._send(values, _TARGETS, _SOURCES, cleanup)

    def refined(self, start: LazyVector, steps: int, cleanup: ExitStack) -> LazyVector:
        """Run ``steps`` fixed-point iterations of `forwards` with teleportation, starting from a `from_rows` vector.

        Uses iterative refinement. The first step computes the residual in double precision. Later steps send only
        the delta from ``start``, in single precision, so they are accurate to about 1e-7 of that delta.
        The next call's residual corrects the remaining error.
        """
        residual = _added(self.forwards(start), start, -1.0).apply(
            partial(_to_tagged_record, _RESIDUAL)
        )
        delta = residual = LazyVector(
            (_persist_rdd(residual, cleanup),), partial(_read_tagged_vector, _RESIDUAL)
        )
        for _ in range(steps - 1):
            delta = _added(self._send_with_pool(delta, short=True), residual)
        return _added(delta, start)

    def ones(self) -> LazyVector:
        """Return a vector with the value 1 for every source."""
        return LazyVector((self.ends[_SOURCES],), _ones)

    def scaled_by_target(self, values: LazyVector) -> LazyVector:
        """Divide each source's value by the sum at its only target, returning 0 where that sum is 0."""
        # The values may come from another PackedLinks, so isolate them to keep the record tags from colliding.
        values = LazyVector(
            (values.apply(partial(_to_tagged_record, _VECTOR)),),
            partial(_read_tagged_vector, _VECTOR),
        )
        totals = self.backwards(self.forwards(values)).apply(
            partial(_to_tagged_record, _TOTALS)
        )
        return LazyVector(
            (*values.inputs, totals), partial(_normalize_per_node, values.read)
        )

    def scaled_by_total(self, values: LazyVector) -> LazyVector:
        """Divide each value by the global sum, returning 0 if that sum is 0."""
        totals = (
            values.apply(partial(_broadcast_shard_total, self.n_shards))
            .flatMap(list)
            .partitionBy(self.n_shards)
        )
        return LazyVector(
            (*values.inputs, totals),
            partial(_normalize_by_total, self.n_shards, values.read),
        )

    def from_rows(self, df: DataFrame, column: str) -> LazyVector:
        """Build a vector from ``column`` of a DataFrame with one row per ``node``."""
        sharded = df.select(
            _shard("node", self.n_shards), "node", col(column).cast("double")
        )
        return LazyVector(
            (_dealt(sharded, self.n_shards, _VECTOR, _pack_vector),),
            partial(_read_tagged_vector, _VECTOR),
        )

    def to_rows(self, **columns: LazyVector) -> DataFrame:
        """Return a DataFrame with one row per ``node`` of the first vector and one column per named vector."""
        first, *others = columns
        other_rdds = [
            columns[name].apply(partial(_to_tagged_record, name)) for name in others
        ]
        packed_rows = columns[first].apply(partial(_pack_columns, others), *other_rdds)
        schema = ", ".join(["node BIGINT", *(f"{name} DOUBLE" for name in columns)])
        return self._frame(packed_rows, ["node", *columns]).mapInArrow(
            _unpack_columns, schema
        )

    def to_state(self, values: LazyVector) -> DataFrame:
        """Serialize the source values to one row per shard. Restoring them requires the same edges and sharding."""
        return self._frame(
            values.apply(_serialize_state, self.ends[_SOURCES]), ["values"]
        )

    def from_state(self, state: DataFrame) -> LazyVector:
        """Restore a vector serialized by `to_state`."""
        saved = state.rdd.map(
            lambda row: (row.shard, (_VECTOR, row["values"]))
        ).partitionBy(self.n_shards)
        return LazyVector((self.ends[_SOURCES], saved), _restore_state)

    def _send(
        self, values: LazyVector, leaving: str, arriving: str, cleanup: ExitStack | None
    ) -> LazyVector:
        sent = values.apply(partial(_build_messages, leaving), self.ends[leaving])
        if cleanup:
            # Once read, messages are only needed to recover a lost partition, so they are not worth spilling to disk.
            _persist_rdd(sent, cleanup, StorageLevel.MEMORY_ONLY)
        received = sent.flatMap(partial(_route_messages, bool(cleanup))).partitionBy(
            self.n_shards
        )
        return LazyVector(
            (self.ends[arriving], received, *([sent] if cleanup else [])),
            partial(_aggregate_messages, arriving),
        )

    def _send_with_pool(self, values: LazyVector, short: bool = False) -> LazyVector:
        sent = values.apply(
            partial(_build_pooled_messages, self.n_shards, short),
            self.ends[_SOURCES],
            self.pool,
        )
        received = sent.flatMap(partial(_route_messages, False)).partitionBy(
            self.n_shards
        )
        return LazyVector(
            (self.ends[_TARGETS], self.pool, received),
            partial(_aggregate_pooled_messages, self.n_shards, short),
        )

    def _frame(self, packed_rows: RDD, column_names: list[str]) -> DataFrame:
        schema = ", ".join(
            ["shard INT", *(f"`{name}` BINARY" for name in column_names)]
        )
        return self.spark.createDataFrame(packed_rows, schema, verifySchema=False)


def should_pack_links(links: DataFrame, n_links: int) -> bool:
    """Return whether there are enough edges to justify packing and both endpoint columns are BIGINT."""
    return n_links >= MIN_PACKED_LINKS and all(
        dtype == "bigint" for _, dtype in links.select("src", "dst").dtypes
    )


def choose_shard_count(spark: SparkSession, n_links: int) -> int:
    """Choose a shard count that leaves no core idle during an iteration's last wave of tasks."""
    n_shards = partitions_for(spark, n_links)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        n_shards
        if n_shards <= n_cores
        else max(2, math.ceil(n_shards / _TASKS_PER_SHARD / n_cores) * n_cores)
    )


def is_dense(links: DataFrame, n_links: int) -> bool:
    """Return whether the graph is too dense to justify `keep_together`, whose joins save one remote edge per node."""
    return n_links > _DENSE_LINKS_PER_NODE * sum(
        links.agg(*map(approx_count_distinct, ENDPOINT_COLUMNS)).first()
    )


def keep_together(
    links: DataFrame, n_shards: int, within: Sequence[str] = ()
) -> tuple[DataFrame, ...]:
    """Co-locate the nodes of a bipartite graph so that nearly every node has a shard-local edge.

    Each source is assigned to the shard of its lowest non-hot target. A target that no source selected moves to the
    shard of one of its sources. Returns the edges, sources and targets, with their shards and the ``within`` columns.
    """
    min_non_hot_dst = F.min(when(~col("is_busy"), col("dst")))
    is_low_degree = count("*") <= _HOT_LINKS_PER_SHARD * n_shards
    src_shard = _shard(
        coalesce(when(is_low_degree, min_non_hot_dst), "src"), n_shards
    ).alias("src_shard")
    by_source = _flag_hot_nodes(links, "dst", n_shards).groupBy("src", *within)
    sources = materialize(by_source.agg(src_shard, is_low_degree.alias("is_quiet")))
    sharded = materialize(salted_join(links, sources.drop(*within), "src"))

    hash_shard = _shard("dst", n_shards)
    candidate_shard = when(col("is_quiet"), col("src_shard"))
    nearest_shard = pmod(
        hash_shard + F.min(pmod(candidate_shard - hash_shard, n_shards)), n_shards
    )
    targets = materialize(
        sharded.groupBy("dst", *within).agg(
            coalesce(nearest_shard, hash_shard).alias("dst_shard")
        )
    )
    sharded = salted_join(
        sharded.drop("is_quiet", *within), targets.drop(*within), "dst"
    )
    return materialize(sharded), sources, targets


def _flag_hot_nodes(
    links: DataFrame, end: str, n_shards: int, *aggregations: Column
) -> DataFrame:
    """Add ``is_busy`` to flag edges whose ``end`` node is hot, plus per-node ``aggregations`` for hot nodes only."""
    is_hot = (count("*") > _HOT_LINKS_PER_SHARD * n_shards).alias("is_busy")
    hot_nodes = materialize(
        links.groupBy(end).agg(is_hot, *aggregations).filter("is_busy")
    )
    return salted_join(links, hot_nodes, end, "left").fillna({"is_busy": False})


def _shard(node: Column | str, n_shards: int) -> Column:
    return pmod(xxhash64(node), n_shards).cast("int")


def _persist_rdd(
    records: RDD, cleanup: ExitStack, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> RDD:
    cleanup.callback(records.persist(level).unpersist)
    return records


def _dealt(df: DataFrame, n_shards: int, tag: str, pack: Callable[..., object]) -> RDD:
    """Partition by the shard id in the first column, and ``pack`` the other columns into one record per shard."""

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches, 2**18):
            shards, *columns = (column.to_numpy() for column in table.columns)
            order = np.argsort(shards, kind="stable")
            for indices in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
                chunk = [_to_bytes(column[indices]) for column in columns]
                yield pa.record_batch(
                    [pa.array(shards[indices[:1]]), pa.array([chunk])],
                    ["shard", "piece"],
                )

    def merge_chunks(records: Iterable[tuple[int, list[bytes]]]) -> Iterator[tuple]:
        chunks = defaultdict(list)
        for shard, chunk in records:
            chunks[shard].append(list(map(_from_bytes, chunk, numpy_dtypes)))
        for shard in list(chunks):
            yield shard, (
                tag,
                tuple(pack(*map(np.concatenate, zip(*chunks.pop(shard))))),
            )

    numpy_dtypes = [
        {"boolean": "?", "int": "i4", "bigint": "i8", "double": "f8"}[dtype]
        for _, dtype in df.dtypes[1:]
    ]
    chunks = df.mapInArrow(split_by_shard, "shard INT, piece ARRAY<BINARY>").rdd.map(
        tuple
    )
    return chunks.partitionBy(n_shards).mapPartitions(
        merge_chunks, preservesPartitioning=True
    )


def _rebatch(batches: Iterator[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows. The last may be smaller, but is never empty."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _identity(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    return columns


def _emit_remote_endpoints(record: tuple) -> Iterator[tuple]:
    """Emit to each peer the distinct remote endpoints of this shard's edges, which define their shared slots."""
    shard, (_, (peer, is_hot, slot, _, _)) = record
    group_keys = 2 * peer + is_hot
    order = np.argsort(group_keys)
    for indices in np.split(order, np.flatnonzero(np.diff(group_keys[order])) + 1):
        nodes = np.sort(slot[indices])
        distinct = nodes[np.append(True, nodes[1:] != nodes[:-1])]
        yield int(peer[indices[0]]), (
            _SLOTS,
            (shard, bool(is_hot[indices[0]]), _to_bytes(distinct)),
        )


def _build_shard_endpoints(
    side: str, as_shares: bool, records: Iterable[tuple]
) -> Iterator[tuple]:
    """Build each shard's source or target matrix from its local edges and the slots received from its peers."""
    entries = defaultdict(list)
    is_target_side = side == _TARGETS
    for shard, (tag, payload) in records:
        if tag == _SLOTS:
            peer, is_hot, nodes = payload
            if is_hot != is_target_side:
                nodes = _from_bytes(nodes, "i8")
                entries[shard].append(
                    np.broadcast_arrays(np.int32(peer), is_hot, nodes, nodes, 1.0)
                )
        elif (side_mask := payload[1] == is_target_side).any():
            *slot_keys, node, weight = (column[side_mask] for column in payload)
            entries[shard].append(
                [
                    *slot_keys,
                    node,
                    (
                        _normalize_weights(node, weight)
                        if as_shares and not is_target_side
                        else weight
                    ),
                ]
            )
    for shard in list(entries):
        yield shard, (
            side,
            tuple(_pack_endpoints(*map(np.concatenate, zip(*entries.pop(shard))))),
        )


def _normalize_weights(node: np.ndarray, weight: np.ndarray) -> np.ndarray:
    _, node_indices = np.unique(node, return_inverse=True)
    return weight / np.bincount(node_indices, weight)[node_indices]


def _pack_endpoints(
    peer: np.ndarray,
    is_busy: np.ndarray,
    slot: np.ndarray,
    node: np.ndarray,
    weight: np.ndarray,
) -> _EndpointMatrix:
    """Build an endpoint matrix, sorted so that peers agree on slot order regardless of input row order."""
    group_keys = 2 * peer + is_busy
    order = np.lexsort((node, slot, group_keys))
    group_keys, slot = group_keys[order], slot[order]
    is_slot_start = np.append(
        True, (group_keys[1:] != group_keys[:-1]) | (slot[1:] != slot[:-1])
    )
    peers, bounds = np.unique(group_keys[is_slot_start] // 2, return_index=True)
    nodes, node_indices = np.unique(node[order], return_inverse=True)
    slot_sizes = np.diff(np.flatnonzero(is_slot_start), append=len(order))
    weights = _pack_weights(weight[order])
    return _EndpointMatrix(
        nodes,
        _downcast(node_indices),
        _downcast(slot_sizes),
        *weights,
        peers.tolist(),
        bounds.tolist(),
    )


def _pack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Dictionary-encode the weights if that more than halves their size. A constant weight needs no indices."""
    distinct, indices = np.unique(weights, return_inverse=True)
    if len(distinct) == 1:
        return distinct, None
    indices = _downcast(indices)
    return (
        (distinct, indices)
        if distinct.nbytes + indices.nbytes < weights.nbytes / 2
        else (weights, None)
    )


def _downcast(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _pack_vector(nodes: np.ndarray, values: np.ndarray) -> _Vector:
    order = np.argsort(nodes)
    return _Vector(nodes[order], values[order])


def _to_bytes(numbers: np.ndarray) -> bytes:
    """Serialize with byte stream split encoding, grouping bytes by position so the high-order ones compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _from_bytes(data: bytes, kind: str = "f8") -> np.ndarray:
    return (
        np.frombuffer(data, np.uint8)
        .reshape(np.dtype(kind).itemsize, -1)
        .T.ravel()
        .view(kind)
    )


def _to_float32_bytes(numbers: np.ndarray) -> bytes:
    """Serialize as float32, prefixed with a shared exponent so that values of any magnitude fit."""
    _, exponent = np.frexp(np.abs(numbers).max())
    return _to_bytes(np.append(exponent, np.ldexp(numbers, -exponent)).astype("f4"))


def _from_float32_bytes(data: bytes) -> np.ndarray:
    numbers = _from_bytes(data, "f4").astype("f8")
    return np.ldexp(numbers[1:], int(numbers[0]))


def _map_shards(
    read: Callable, compute: Callable, records: Iterable[tuple]
) -> Iterator:
    freeze_gc_objects()
    shards = defaultdict(dict)
    for shard, (tag, payload) in records:
        shards[shard][tag] = (
            _EndpointMatrix(*payload) if tag in (_SOURCES, _TARGETS) else payload
        )
    for shard, shard_records in shards.items():
        yield from compute(shard, read(shard_records), shard_records)


def _build_messages(
    leaving: str, shard: int, vector: _Vector, held: dict
) -> Iterator[tuple]:
    if leaving in held:
        yield shard, (_SENT, dict(held[leaving].spread(vector)))


def _route_messages(keep_own: bool, record: tuple) -> list[tuple]:
    shard, (_, messages) = record
    return [
        (peer, (shard, message))
        for peer, message in messages.items()
        if peer != shard or not keep_own
    ]


def _aggregate_messages(arriving: str, held: dict) -> _Vector:
    """Sum a shard's incoming messages. Only its message to itself is read from ``_SENT``; the rest are shuffled in."""
    return (
        held[arriving].gather(held.get(_SENT, {}) | held)
        if arriving in held
        else _EMPTY_VECTOR
    )


def _build_pool_record(
    damping: float, drain_dead_ends: bool, shard: int, shares: _Vector, held: dict
) -> list[tuple]:
    dangling_mask = drain_dead_ends & ~np.isin(
        shares.nodes, held.get(_SOURCES, _EMPTY_VECTOR).nodes, assume_unique=True
    )
    return [
        (
            shard,
            (
                _POOL,
                (
                    shares.nodes,
                    np.where(dangling_mask, 1.0, 1.0 - damping),
                    shares.values,
                    damping,
                ),
            ),
        )
    ]


def _build_pooled_messages(
    n_shards: int, short: bool, shard: int, vector: _Vector, held: dict
) -> Iterator[tuple]:
    if _POOL in held:
        pool = _TeleportPool(*held[_POOL])
        teleport_mass = float(np.sum(vector.at(pool.nodes) * pool.leaks))
        damped = _Vector(vector.nodes, pool.damping * vector.values)
        messages = (
            dict(held[_SOURCES].spread(damped, short)) if _SOURCES in held else {}
        )
        yield shard, (
            _SENT,
            {peer: (teleport_mass, messages.get(peer)) for peer in range(n_shards)},
        )


def _aggregate_pooled_messages(n_shards: int, short: bool, held: dict) -> _Vector:
    if _POOL not in held:
        return _EMPTY_VECTOR
    pool = _TeleportPool(*held[_POOL])
    received = {peer: held[peer] for peer in range(n_shards) if peer in held}
    values = sum(teleport_mass for teleport_mass, _ in received.values()) * pool.shares
    if _TARGETS in held:
        messages = {peer: message for peer, (_, message) in received.items()}
        values += held[_TARGETS].gather(messages, short).at(pool.nodes)
    return _Vector(pool.nodes, values)


def _added(values: LazyVector, other: LazyVector, factor: float = 1.0) -> LazyVector:
    """Return ``values + factor * other`` at the nodes of ``values``. Different input records must not share a tag."""
    return LazyVector(
        (*values.inputs, *other.inputs),
        partial(_add_scaled, values.read, other.read, factor),
    )


def _add_scaled(
    read: Callable[[dict], _Vector],
    read_more: Callable[[dict], _Vector],
    factor: float,
    held: dict,
) -> _Vector:
    nodes, values = read(held)
    return _Vector(nodes, values + factor * read_more(held).at(nodes))


def _ones(held: dict) -> _Vector:
    nodes = held.get(_SOURCES, _EMPTY_VECTOR).nodes
    return _Vector(nodes, np.ones(len(nodes)))


def _to_tagged_record(tag: str, shard: int, vector: _Vector, held: dict) -> list[tuple]:
    return [(shard, (tag, tuple(vector)))]


def _read_tagged_vector(tag: str, held: dict) -> _Vector:
    return _Vector(*held.get(tag, _EMPTY_VECTOR))


def _normalize_per_node(read: Callable[[dict], _Vector], held: dict) -> _Vector:
    nodes, values = read(held)
    totals = _read_tagged_vector(_TOTALS, held).at(nodes)
    return _Vector(
        nodes, np.divide(values, totals, out=np.zeros(len(nodes)), where=totals != 0)
    )


def _broadcast_shard_total(
    n_shards: int, shard: int, vector: _Vector, held: dict
) -> Iterator[list[tuple]]:
    total = float(vector.values.sum())
    yield [(peer, ((_TOTALS, shard), total)) for peer in range(n_shards)]


def _normalize_by_total(
    n_shards: int, read: Callable[[dict], _Vector], held: dict
) -> _Vector:
    nodes, values = read(held)
    total = sum(held.get((_TOTALS, shard), 0.0) for shard in range(n_shards))
    return _Vector(nodes, values / total if total else np.zeros(len(nodes)))


def _serialize_state(shard: int, vector: _Vector, held: dict) -> list[tuple]:
    return (
        [(shard, _to_bytes(vector.at(held[_SOURCES].nodes)))]
        if _SOURCES in held
        else []
    )


def _restore_state(held: dict) -> _Vector:
    return (
        _Vector(held[_SOURCES].nodes, _from_bytes(held[_VECTOR]))
        if _SOURCES in held
        else _EMPTY_VECTOR
    )


def _pack_columns(
    others: list[str], shard: int, vector: _Vector, held: dict
) -> list[tuple]:
    columns = *vector, *(
        _read_tagged_vector(name, held).at(vector.nodes) for name in others
    )
    return [(shard, *(column.tobytes() for column in columns))]


def _unpack_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, nodes, *columns in zip(*batch.columns):
            arrays = [
                np.frombuffer(nodes.as_py(), np.int64),
                *(np.frombuffer(column.as_py()) for column in columns),
            ]
            yield pa.record_batch(arrays, batch.schema.names[1:])
