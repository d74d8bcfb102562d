"""Exactly-once sinks that let a streaming job be stopped and restarted at any point."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ripplekit.operators.lineage import scratch_space
from ripplekit.session import sql_settings
from ripplekit.sources.versions import Version
from ripplekit.sources.workspace import Workspace
from ripplekit.streaming.landing import LandingZone

# There is no watermark, so state grows without bound. RocksDB keeps it on disk and uploads only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}


def _run_available_batches(
    landing: LandingZone,
    stream_name: str,
    stream_df: DataFrame,
    output_mode: str,
    process_batch: Callable[[Version, DataFrame], None],
) -> None:
    """Call ``process_batch`` on each available micro-batch and commit the result as a new workspace version.

    The batch ID is committed with the version, so a batch that Spark replays after a restart is not
    applied twice. It is still fully consumed so that Spark commits the stream's state store.
    """
    workspace = landing.workspace
    metadata_key = f"stream {stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= workspace.notes.get(metadata_key, {}).get("batch_id", -1):
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_space(), workspace.new_version() as version:
            process_batch(version, batch_df)
            version.notes[metadata_key] = {"batch_id": batch_id}

    _drain(
        landing,
        stream_name,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
    )


def upsert_batches(
    landing: LandingZone, table_name: str, stream_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a table, writing only the rows that each micro-batch changes."""
    _run_available_batches(
        landing,
        table_name,
        stream_df,
        "update",
        lambda version, batch_df: version.upsert(table_name, batch_df, key),
    )
    return stored_or_empty(landing.workspace, table_name, stream_df)


def append_batches(
    landing: LandingZone, table_name: str, stream_df: DataFrame
) -> DataFrame:
    """Append a stream to a Parquet directory. Spark's file sink provides exactly-once semantics."""
    folder = landing.workspace.output / table_name
    _drain(
        landing,
        table_name,
        stream_df.writeStream.format("parquet").option("path", folder.path),
    )
    return folder.spark.read.schema(stream_df.schema).parquet(folder.path)


def stored_or_empty(
    workspace: Workspace, table_name: str, like: DataFrame
) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame with the schema of ``like`` if none exists yet."""
    if workspace.is_stored(table_name):
        return workspace.table(table_name)
    return workspace.spark.createDataFrame([], like.schema).limit(0)


def _drain(landing: LandingZone, stream_name: str, writer: DataStreamWriter) -> None:
    """Process all available files in micro-batches, then stop the query."""
    workspace = landing.workspace
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": landing.partitions}
        if landing.partitions
        else {}
    )
    writer = writer.option(
        "checkpointLocation", (workspace.output / "_streams" / stream_name).path
    )
    with sql_settings(workspace.spark, {**_STATE_SETTINGS, **shuffle_settings}):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
