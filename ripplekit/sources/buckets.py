"""Bucketed Parquet datasets, hash-partitioned on write to avoid shuffles in later joins.

Spark only reads bucketing metadata from the catalog. Each call registers an external table just long enough to
write or resolve it, so the directory is the only persistent state.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ripplekit.session import sql_settings


def write_buckets(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> None:
    """Write one file per bucket, sorted by ``keys``, to a new directory.

    Spark's writer sorts by bucket first and rehashes the keys on every comparison. Pre-sorting reduces this to
    one comparison per row. The ``observe`` call prevents the optimizer from eliminating that sort.
    """
    sorted_df = df.repartition(n_buckets, *keys).sortWithinPartitions(*keys)
    with _temporary_table(df.sparkSession, n_buckets) as table:
        writer = (
            sorted_df.observe(table, count("*"))
            .write.bucketBy(n_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(table, "parquet", path=path)


def read_buckets(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Read a dataset written by `write_buckets`, preserving its bucketing."""
    bucket_clause = f"CLUSTERED BY ({', '.join(keys)}) INTO {n_buckets} BUCKETS"
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark, n_buckets) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
        )
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession, n_buckets: int) -> Iterator[str]:
    name = f"ripplekit_{uuid.uuid4().hex}"
    try:
        with sql_settings(spark, {"spark.sql.sources.bucketing.maxBuckets": n_buckets}):
            yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
