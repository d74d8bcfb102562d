"""Label snapshots, stored as one Parquet partition per timestamp."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, translate

from ripplekit.sources.folders import Folder
from ripplekit.sources.schemas import SCHEMAS

_SCHEMA = f"{SCHEMAS['label_snapshots']}, snapshot STRING"


class SnapshotStore:
    """A directory of immutable label snapshots.

    Snapshot names have the form ``20250131_235959``, with optional fractional seconds.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def names(self) -> list[str]:
        """Return the snapshot names, oldest first."""
        return [name.removeprefix("snapshot=") for name in self._folder.names()]

    def read(self) -> DataFrame:
        """Read all rows as (snapshot_ts, user_id, snapshot). Filtering on ``snapshot`` prunes partitions."""
        spark = self._folder.spark
        if not self.names():
            return spark.createDataFrame([], _SCHEMA)
        return spark.read.schema(_SCHEMA).parquet(self._folder.path)

    def add(self, snapshots: DataFrame) -> None:
        """Write each snapshot in the (snapshot_ts, user_id) rows atomically, skipping those that already exist."""
        # Cast to string instead of using ``date_format`` so the name is independent of the session time zone.
        name = translate(col("snapshot_ts").cast("string"), " -:", "_")
        new_rows = snapshots.select(
            "snapshot_ts", "user_id", name.alias("snapshot")
        ).filter(~name.isin(self.names()))
        self._folder.create_many(new_rows.write.partitionBy("snapshot").parquet)

    def add_current(self, labels: DataFrame) -> str:
        """Write the labeled user IDs as a snapshot at the current UTC time and return its name."""
        now = datetime.now(timezone.utc)
        snapshot_ts = (
            lit(f"{now:%Y-%m-%d %H:%M:%S.%f}")
            .cast("timestamp_ntz")
            .alias("snapshot_ts")
        )
        name = f"{now:%Y%m%d_%H%M%S}" + f"{now:.%f}".rstrip(".0")
        self._folder.create_once(
            f"snapshot={name}", labels.select(snapshot_ts, "user_id").write.parquet
        )
        return name
