"""Maintenance jobs for edge tables and document collections."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ripplekit.operators.frames import union_all
from ripplekit.operators.lineage import tidy
from ripplekit.operators.risk import feed
from ripplekit.operators.risk.edges import EDGE_KINDS, TRANSFERS
from ripplekit.operators.risk.labels import is_within_max_depth
from ripplekit.session import map_concurrently
from ripplekit.sources.collections import DocumentCollection
from ripplekit.sources.folders import UniqueFolder
from ripplekit.sources.workspace import Workspace


@tidy
def merge_feed_into_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the ledger feed into both edge tables, deduplicating transactions.

    Invalid feed rows are written to ``rejected_feed``. Returns the merge result for each vertex pair in the feed.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    feed_df = workspace.table("wallet_feed")
    merge_results = map_concurrently(
        spark,
        lambda kind: feed.merge(feed_df, workspace.table(kind.table), kind),
        EDGE_KINDS,
    )
    edge_tables = {
        kind.table: result.edges for kind, result in zip(EDGE_KINDS, merge_results)
    }
    with workspace.new_version() as version:
        version.replace_all({**edge_tables, "rejected_feed": feed.rejected(feed_df)})
    return union_all(*(result.report for result in merge_results))


@tidy
def compact_transfer_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge parallel transfer edges and drop duplicate entries, which inflate risk. Returns one row per pair."""
    workspace = Workspace(spark, data_dir, output_dir)
    compacted = feed.compact_edges(workspace.table("transfers"), TRANSFERS)
    workspace.store("transfers", compacted.edges)
    return compacted.report


@tidy
def collection_save_and_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "json",
) -> DataFrame:
    """Round-trip the investigation reports through a collection format, exercising every save mode.

    The check uses a new, unique directory, so ``overwrite`` replaces only its own output. Returns the
    reloaded collection, which must equal the original reports.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    reports = workspace.table("post_mortem")
    collection = DocumentCollection(
        UniqueFolder(workspace.output / "collections", "reports").path, file_format
    )
    collection.save(reports)
    collection.save(reports.filter(is_within_max_depth()), "overwrite")
    collection.save(reports.filter(~is_within_max_depth().eqNullSafe(True)), "append")
    collection.save(reports, "ignore")
    try:
        collection.save(reports, "error")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return collection.load(spark, reports.schema)
    raise RuntimeError(
        f"format {file_format!r} wrote to an existing collection in mode 'error'"
    )
