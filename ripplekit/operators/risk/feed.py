"""Edge table maintenance: upsert the ledger feed and compact duplicate edges.

Both edge tables are processed in the feed schema: (edge_id, user_id, target_id, entries).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    raise_error,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from ripplekit.functions.numeric import or_zero
from ripplekit.operators.frames import observe_metrics
from ripplekit.operators.lineage import materialize
from ripplekit.operators.risk.edges import EDGE_KINDS, EdgeKind
from ripplekit.operators.skew import salted_join

# Spark and Parquet both use 31-bit offsets within a row. Each entry takes _ENTRY_BYTES plus the length of its ID.
MAX_ROW_BYTES = 2**31 - 2**20
_ENTRY_BYTES = 48

_KINDS = [kind.kind for kind in EDGE_KINDS]
_PAIR_COLUMNS = ["user_id", "target_id"]
_ENTRY_COLUMNS = ["tx_id", "amount", "tx_at"]


@dataclass(frozen=True)
class EdgeRewriteResult:
    """A fully rewritten edge table and a report with one row per affected pair."""

    edges: DataFrame
    report: DataFrame


def filter_valid_transactions(feed: DataFrame) -> DataFrame:
    """Return the transfer and payment records whose endpoints are both non-null."""
    return feed.filter(col("kind").isin(_KINDS)).dropna(subset=_PAIR_COLUMNS)


def rejected(feed: DataFrame) -> DataFrame:
    """Return the invalid feed records, each with a rejection ``reason``."""
    reason = (
        when(~col("kind").isin(_KINDS).eqNullSafe(True), "unknown_kind")
        .when(isnull("user_id"), "missing_user")
        .when(isnull("target_id"), "missing_target")
    )
    return feed.withColumn("reason", reason).filter("reason IS NOT NULL")


def transaction_key() -> Column:
    """Build a unique string key from a transaction's kind, endpoints and ID."""
    return to_json(array("kind", *_PAIR_COLUMNS, "tx_id"))


def get_edge_transactions(edges: DataFrame, kind: EdgeKind) -> DataFrame:
    """Explode edges into (kind, user_id, target_id, tx_id) rows, deduplicated within each edge."""
    exploded = _to_feed_schema(edges, kind).withColumn(
        "tx_id", explode(array_distinct("entries.tx_id"))
    )
    return exploded.select(lit(kind.kind).alias("kind"), *_PAIR_COLUMNS, "tx_id")


def merge(feed: DataFrame, edges: DataFrame, kind: EdgeKind) -> EdgeRewriteResult:
    """Upsert new transactions of one kind: append to the pair's lowest-ID edge, or insert a new edge.

    Raises `OverflowError` if an entry array would exceed the row size limit (about 30 million entries).
    """
    transactions = (
        filter_valid_transactions(feed)
        .filter(col("kind") == kind.kind)
        .select(*_PAIR_COLUMNS, *_ENTRY_COLUMNS)
        .distinct()
    )
    matching_edges = materialize(_get_matching_edges(transactions, edges, kind))
    transactions = materialize(
        _flag_existing_transactions(transactions, matching_edges)
    )
    is_new = ~col("is_held")
    incoming_stats = transactions.groupBy(*_PAIR_COLUMNS).agg(
        count_if(is_new).alias("n_added"),
        count_if("is_held").alias("n_skipped"),
        F.sum(when(is_new, _entry_bytes(col("tx_id")))).alias("bytes_added"),
    )
    existing_stats = matching_edges.groupBy(*_PAIR_COLUMNS).agg(
        F.min("edge_id").alias("edge_id"),
        F.sum(array_size("tx_ids")).alias("n_before"),
        min_by(_list_bytes("tx_ids"), "edge_id").alias("bytes_before"),
    )
    pairs = _validate_list_sizes(
        incoming_stats.join(existing_stats, _PAIR_COLUMNS, "left"),
        col("bytes_added") + or_zero("bytes_before"),
    )

    merged = _append_entries(
        _to_feed_schema(edges, kind),
        transactions.filter(is_new),
        pairs.select(*_PAIR_COLUMNS, "edge_id"),
    )
    n_total = or_zero("n_before") + col("n_added")
    action = (
        when(isnull("edge_id"), "inserted")
        .when(col("n_added") > 0, "extended")
        .otherwise("unchanged")
    )
    report = pairs.select(
        lit(kind.kind).alias("kind"),
        *_PAIR_COLUMNS,
        action.alias("action"),
        "n_added",
        "n_skipped",
        n_total.alias("n_total"),
    )
    return EdgeRewriteResult(_to_table_schema(merged, kind), report)


def compact_edges(edges: DataFrame, kind: EdgeKind) -> EdgeRewriteResult:
    """Merge each pair's edges into its lowest-ID edge, dropping null and duplicate entries.

    Entries are deduplicated as individual rows across all tasks, then collected into one array per pair. The edges and
    the report are both derived from those arrays. Raises `OverflowError` if a pair's distinct entries exceed the row size
    limit (about 30 million entries). This is checked first, as collecting such an array would exhaust executor memory.
    """
    edges = _to_feed_schema(edges, kind)
    _validate_pair_sizes(edges)
    by_pair = _deduplicate_entries(edges).groupBy(*_PAIR_COLUMNS)
    counts = F.sum("n_heads").alias("n_edges"), F.sum("n").alias("n_before")
    pairs = materialize(
        by_pair.agg(
            F.min("edge_id").alias("edge_id"), *counts, _as_list(col("is_kept"))
        )
    )
    report = pairs.select(
        col("user_id").alias(kind.payer),
        col("target_id").alias(kind.target),
        "edge_id",
        "n_edges",
        "n_before",
        array_size("entries.amount").cast("long").alias("n_after"),
        _list_sum("entries.amount").alias("total_amount"),
        array_min("entries.tx_at").alias("first_at"),
        array_max("entries.tx_at").alias("last_at"),
    )
    return EdgeRewriteResult(
        _to_table_schema(pairs.select("edge_id", *_PAIR_COLUMNS, "entries"), kind),
        report,
    )


def _validate_pair_sizes(edges: DataFrame) -> None:
    """Raise `OverflowError` if any pair's distinct entries exceed the row size limit.

    The size including duplicates is an upper bound that needs only one sum over each edge's transaction IDs. Only
    pairs over the limit, at most one per 2 GB of entries, are deduplicated and measured again.
    """
    n_bytes = col("n_bytes")
    edge_tx_ids = edges.select(*_PAIR_COLUMNS, col("entries.tx_id").alias("tx_ids"))
    oversized_pairs = (
        edge_tx_ids.groupBy(*_PAIR_COLUMNS)
        .agg(F.sum(_list_bytes("tx_ids")).alias("n_bytes"))
        .filter(n_bytes > MAX_ROW_BYTES)
    )
    try:
        _validate_list_sizes(oversized_pairs, n_bytes)
    except OverflowError:
        join_key = struct(
            *_PAIR_COLUMNS
        )  # Joining on a struct is null-safe, so null endpoints also match.
        oversized_edges = edges.join(
            broadcast(oversized_pairs.select(join_key.alias("pair"))),
            join_key == col("pair"),
            "left_semi",
        )
        distinct_entries = _deduplicate_entries(oversized_edges).filter("is_kept")
        _validate_list_sizes(
            distinct_entries.groupBy(*_PAIR_COLUMNS).agg(
                F.sum(_entry_bytes(col("tx_id"))).alias("n_bytes")
            ),
            n_bytes,
        )


def _deduplicate_entries(edges: DataFrame) -> DataFrame:
    """Return each pair's distinct entries with their minimum ``edge_id`` and occurrence count ``n``.

    ``n_heads`` counts the arrays that start with the entry. A pair's null entries and empty edges are grouped into
    one row with ``is_kept`` set to false.
    """
    exploded = edges.select(
        "edge_id",
        *_PAIR_COLUMNS,
        posexplode_outer("entries").alias("position", "entry"),
    )
    return (
        exploded.select("*", "entry.*", isnotnull("entry").alias("is_kept"))
        .groupBy(*_PAIR_COLUMNS, "is_kept", *_ENTRY_COLUMNS)
        .agg(
            F.min("edge_id").alias("edge_id"),
            count_if(or_zero("position") == 0).alias("n_heads"),
            count("position").alias("n"),
        )
    )


def _append_entries(
    edges: DataFrame, new_entries: DataFrame, first_edges: DataFrame
) -> DataFrame:
    """Return all edges, appending each pair's new entries to its first edge or inserting an edge if it has none."""
    entry_lists = materialize(
        new_entries.groupBy(*_PAIR_COLUMNS)
        .agg(_as_list(lit(True)))
        .join(first_edges, _PAIR_COLUMNS)
    )
    additions = entry_lists.filter("edge_id IS NOT NULL").select(
        "edge_id", col("entries").alias("added")
    )
    merged_entries = coalesce(concat("entries", "added"), "entries", "added")
    updated_edges = edges.join(additions, "edge_id", "left").select(
        "edge_id", *_PAIR_COLUMNS, merged_entries.alias("entries")
    )
    return updated_edges.unionByName(
        _assign_edge_ids(entry_lists.filter("edge_id IS NULL"), edges)
    )


def _entry_bytes(tx_id: Column) -> Column:
    return or_zero(octet_length(tx_id)) + _ENTRY_BYTES


def _list_bytes(tx_ids_col: str) -> Column:
    return aggregate(
        tx_ids_col, lit(0).cast("long"), lambda acc, tx_id: acc + _entry_bytes(tx_id)
    )


def _list_sum(amounts_col: str) -> Column:
    """Sum an array's non-null values, returning null if there are none."""
    return aggregate(
        amounts_col,
        lit(None).cast("double"),
        lambda acc, amount: coalesce(acc + amount, acc, amount),
    )


def _validate_list_sizes(pairs: DataFrame, list_bytes: Column) -> DataFrame:
    """Materialize and return ``pairs``, raising `OverflowError` if an entry array would exceed the row size limit."""
    oversized_pair = when(
        list_bytes > MAX_ROW_BYTES, concat_ws(" to ", *pairs.columns[:2])
    )
    pairs, observation = observe_metrics(pairs, F.max(oversized_pair).alias("pair"))
    pairs = materialize(pairs)
    if observation.get["pair"]:
        raise OverflowError(
            f"the transactions from {observation.get['pair']} do not fit the 2 GB that one edge can hold"
        )
    return pairs


def _to_feed_schema(edges: DataFrame, kind: EdgeKind) -> DataFrame:
    return edges.select("edge_id", kind.payer, kind.target, kind.entries).toDF(
        "edge_id", *_PAIR_COLUMNS, "entries"
    )


def _to_table_schema(edges: DataFrame, kind: EdgeKind) -> DataFrame:
    return edges.toDF("edge_id", kind.payer, kind.target, kind.entries)


def _get_matching_edges(
    transactions: DataFrame, edges: DataFrame, kind: EdgeKind
) -> DataFrame:
    """Return the edges whose pair appears in ``transactions``, each with its ``tx_ids`` array."""
    edge_tx_ids = _to_feed_schema(edges, kind).select(
        "edge_id", *_PAIR_COLUMNS, col("entries.tx_id").alias("tx_ids")
    )
    return salted_join(
        edge_tx_ids,
        transactions.select(*_PAIR_COLUMNS).distinct(),
        _PAIR_COLUMNS,
        "left_semi",
    )


def _flag_existing_transactions(
    transactions: DataFrame, matching_edges: DataFrame
) -> DataFrame:
    existing = matching_edges.select(
        *_PAIR_COLUMNS, explode("tx_ids").alias("tx_id"), lit(True).alias("is_held")
    ).distinct()
    return transactions.join(existing, [*_PAIR_COLUMNS, "tx_id"], "left").fillna(
        {"is_held": False}
    )


def _as_list(condition: Column) -> Column:
    """Collect the rows matching ``condition`` into an ``entries`` array sorted by transaction time."""
    sorted_entries = sort_array(
        collect_list(when(condition, struct("tx_at", "tx_id", "amount")))
    )
    return transform(
        sorted_entries,
        lambda entry: struct(*(entry[name].alias(name) for name in _ENTRY_COLUMNS)),
    ).alias("entries")


def _assign_edge_ids(new_edges: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign IDs to ``new_edges`` from the widest gap in the ID ranges of ``edges``, usually above the maximum ID."""
    by_top_byte = edges.groupBy(shiftright("edge_id", 56)).agg(
        F.min("edge_id"), F.max("edge_id")
    )
    id_ranges = {0: (0, 0)} | {
        top_byte: (min_id, max_id) for top_byte, min_id, max_id in by_top_byte.collect()
    }
    range_starts, range_ends = zip(*sorted(id_ranges.values()))
    last_used, next_used = max(
        zip(range_ends, [*range_starts[1:], 2**63 - 1]), key=lambda gap: gap[1] - gap[0]
    )
    with_ids = new_edges.withColumn(
        "unused", monotonically_increasing_id() + last_used + 1
    )
    candidate_id = col("unused")
    validated_id = when(candidate_id < next_used, candidate_id).otherwise(
        raise_error("no gap is wide enough for new edge ids")
    )
    return with_ids.select(validated_id.alias("edge_id"), *_PAIR_COLUMNS, "entries")
