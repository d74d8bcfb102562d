"""Materialization of expensive pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ripplekit.operators.lineage import materialize
from ripplekit.session import sql_settings

# Delete shuffle files as soon as the result is written. Partial aggregation depends on input order, so if a
# retried task produces different output, Spark must also rerun all downstream tasks that read it.
_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.shuffle.orderIndependentChecksum.enabled": True,
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": True,
}


def materialize_stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared folder and clean up its upstream shuffle files."""
    with sql_settings(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df)
