"""Validation of raw edge rows against the vertex table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from ripplekit.functions.numeric import is_finite, is_positive
from ripplekit.operators.graph.model import ENDPOINT_COLUMNS, merge_parallel_edges
from ripplekit.operators.skew import salted_join

# Maximum deviation from 1 for a sum of weights to be considered normalized.
STOCHASTIC_TOLERANCE = 1e-9


def is_close_to_one(column: str) -> Column:
    """Check whether a sum of weights is within ``STOCHASTIC_TOLERANCE`` of 1."""
    return F.abs(col(column) - 1) <= STOCHASTIC_TOLERANCE


def filter_valid_weights(edges: DataFrame) -> DataFrame:
    """Return the rows whose weight is finite and positive."""
    return edges.filter(is_positive("weight"))


def aggregate_valid_links(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate valid edges into one (src, dst, n_rows, weight) row per pair of known vertices."""
    edges = filter_valid_weights(edges).select(
        *ENDPOINT_COLUMNS, lit(1).alias("n_rows"), "weight"
    )
    links = merge_parallel_edges(edges)
    for endpoint in ENDPOINT_COLUMNS:
        links = salted_join(
            links,
            vertices.select(col("id").alias(endpoint)),
            endpoint,
            "left_semi",
            keys_like=edges,
        )
    return links.select(*edges.columns)


def validate_links(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Deduplicate edge rows, adding ``n_copies`` and a rejection ``reason`` that is null for valid rows."""
    deduplicated = edges.groupBy(*edges.columns).agg(count("*").alias("n_copies"))
    for endpoint in ENDPOINT_COLUMNS:
        known_vertices = vertices.select(
            col("id").alias(endpoint), lit(True).alias(f"{endpoint}_known")
        )
        deduplicated = salted_join(
            deduplicated, known_vertices, endpoint, "left", keys_like=edges
        )
    reason = (
        when(isnull("src") | isnull("dst"), "missing_end")
        .when(isnull("src_known"), "unknown_src")
        .when(isnull("dst_known"), "unknown_dst")
        .when(isnull("weight"), "missing_weight")
        .when(~is_finite("weight"), "weight_not_finite")
        .when(col("weight") <= 0, "weight_not_positive")
    )
    return deduplicated.select(*edges.columns, "n_copies", reason.alias("reason"))


def audit_outflow(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Report each vertex's valid out/in row counts, rejected row count, outbound weight, and whether it sums to 1."""
    validated = validate_links(vertices, edges.select(*ENDPOINT_COLUMNS, "weight"))
    endpoints = validated.unpivot(
        ["weight", "n_copies", "reason"], list(ENDPOINT_COLUMNS), "end", "id"
    )
    is_valid = isnull("reason")
    is_outbound = col("end") == "src"
    n_copies = col("n_copies")
    totals = endpoints.groupBy("id").agg(
        F.sum(when(is_valid & is_outbound, n_copies)).alias("n_out"),
        F.sum(when(is_valid & ~is_outbound, n_copies)).alias("n_in"),
        F.sum(when(~is_valid & is_outbound, n_copies)).alias("n_rejected"),
        F.sum(when(is_valid & is_outbound, n_copies * col("weight"))).alias(
            "out_weight"
        ),
    )
    status = (
        when(col("n_out") + col("n_in") == 0, "isolated")
        .when(col("n_out") == 0, "dangling")
        .when(is_close_to_one("out_weight"), "ok")
        .otherwise("unscaled")
    )
    return (
        vertices.select("id")
        .join(totals, "id", "left")
        .fillna(0)
        .withColumn("status", status)
    )
