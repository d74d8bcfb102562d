"""Neighbourhood size estimation using HyperLogLog sketches, which avoids enumerating vertex pairs.

A sketch with a given ``precision`` has a standard error of about ``1.04 / sqrt(2 ** precision)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from ripplekit.operators.frames import union_all
from ripplekit.operators.lineage import materialize
from ripplekit.operators.skew import salted_join


def estimate_reach(
    sources: DataFrame, edges: DataFrame, steps: int, precision: int = 12
) -> DataFrame:
    """Return each source ``id`` with its exact ``n_direct`` other successors and ``est_reach`` within ``steps`` hops.

    The k-hop neighbourhood of a vertex is the union of the (k - 1)-hop neighbourhoods of itself and its
    successors. Sketches are built backwards from the last hop, and only for vertices reachable from a source.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    edges = materialize(edges.filter("src <> dst").select("src", "dst").distinct())
    reachable = sources.select(col("id").alias("src"))
    layers = []
    for _ in range(steps):
        reachable = materialize(reachable.distinct())
        layers.append(
            salted_join(edges, reachable, "src", "left_semi").union(
                reachable.select("src", "src")
            )
        )
        reachable = layers[-1].select(col("dst").alias("src"))

    n_direct = (count("*") - 1).alias("n_direct")
    sketches = (
        layers.pop().groupBy("src").agg(_build_sketch("dst", precision), n_direct)
    )
    for layer in reversed(layers):
        dst_sketches = materialize(sketches.select(col("src").alias("dst"), "sketch"))
        merged_sketch = hll_union_agg("sketch").alias("sketch")
        sketches = (
            salted_join(layer, dst_sketches, "dst")
            .groupBy("src")
            .agg(merged_sketch, n_direct)
        )
    estimate = greatest(hll_sketch_estimate("sketch"), col("n_direct") + 1)
    return sketches.select(
        col("src").alias("id"), "n_direct", estimate.alias("est_reach")
    )


def neighbours(
    memberships: DataFrame, member_col: str, group_col: str, precision: int = 14
) -> DataFrame:
    """Return each member's exact ``n_groups`` and ``est_neighbours``, the distinct member count across those groups.

    The count includes the member itself, and is exact if at most one of its groups has other members. Otherwise the
    sketches of all shared groups are merged once per distinct set of groups, which avoids replicating a large
    group's sketch to all of its members.
    """
    pairs = materialize(memberships.select(member_col, group_col).distinct())
    groups = materialize(
        pairs.groupBy(group_col).agg(
            count("*").alias("size"), _build_sketch(member_col, precision)
        )
    )
    pairs_with_size = materialize(salted_join(pairs, groups.drop("sketch"), group_col))

    is_shared = col("size") > 1
    group_set_hash = when(
        count_if(is_shared) > 1, bit_xor(when(is_shared, xxhash64(group_col)))
    )
    member_aggs = (
        count("*").alias("n_groups"),
        F.max("size").alias("largest"),
        group_set_hash.alias("group_set"),
    )
    member_stats = materialize(pairs_with_size.groupBy(member_col).agg(*member_aggs))

    multi_group = member_stats.filter("group_set IS NOT NULL")
    group_sets = salted_join(
        pairs_with_size.filter(is_shared),
        multi_group.select(member_col, "group_set"),
        member_col,
    )
    union_sizes = (
        salted_join(
            group_sets.select("group_set", group_col).distinct(),
            groups.filter(is_shared),
            group_col,
            keys_like=pairs,
        )
        .groupBy("group_set")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_in_union"))
    )
    counts = union_all(
        salted_join(multi_group, union_sizes, "group_set"),
        member_stats.filter("group_set IS NULL"),
    )
    return counts.select(
        member_col,
        "n_groups",
        greatest("n_in_union", "largest").alias("est_neighbours"),
    )


def _build_sketch(column: str, precision: int) -> Column:
    """Build an HLL sketch of hashed IDs, since sketches support only some types and ignore empty strings."""
    return hll_sketch_agg(xxhash64(column), precision).alias("sketch")
