"""Landing directories used as file sources by streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ripplekit.operators.skew import HotKeys
from ripplekit.session import partitions_for
from ripplekit.sources.schemas import SCHEMAS
from ripplekit.sources.workspace import Workspace

REPLAY_BATCHES = 3
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class LandingZone:
    """A directory that receives incoming Parquet files for one table.

    ``partitions`` is the number of state store partitions to use, if the table's final size is known.
    """

    workspace: Workspace
    table: str
    path: str
    files_per_batch: int = FILES_PER_BATCH
    partitions: int | None = None

    @classmethod
    def of(
        cls, workspace: Workspace, table: str, landing_dir: str | None
    ) -> LandingZone:
        """Create a landing zone for ``landing_dir`` or, if unset, one that replays the source table in batches.

        A table with enough files is replayed in place; otherwise it is first split into more files.
        """
        if landing_dir:
            return cls(workspace, table, str(landing_dir))
        path = workspace.delivery(table).path
        replay_dir = workspace.output / "replay"
        reader = workspace.spark.read.schema(SCHEMAS[table])
        source_df = reader.parquet(path)
        n_rows = source_df.count()
        partitions = partitions_for(workspace.spark, n_rows)
        if (replay_dir / table).exists() or len(
            source_df.inputFiles()
        ) < REPLAY_BATCHES:
            writer = source_df.write.option(
                "maxRecordsPerFile", math.ceil(n_rows / (REPLAY_BATCHES * partitions))
            )
            path = replay_dir.create_once(table, writer.parquet)
        files_per_batch = math.ceil(
            len(reader.parquet(path).inputFiles()) / REPLAY_BATCHES
        )
        return cls(
            workspace, table, path, min(files_per_batch, FILES_PER_BATCH), partitions
        )

    def stream(self, repeats_by: str | None = None) -> DataFrame:
        """Read the landing directory as a streaming DataFrame.

        ``repeats_by`` is the column the job will deduplicate on. Streaming deduplication happens only after
        a shuffle, so if that column has hot keys, each task first deduplicates its Arrow batches to reduce skew.
        """
        reader = self.workspace.spark.readStream.schema(SCHEMAS[self.table])
        stream_df = reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )
        if repeats_by and HotKeys.find(self.typical_batch(), [repeats_by]):
            return stream_df.mapInArrow(
                partial(_deduplicate_within_batches, key=repeats_by), stream_df.schema
            )
        return stream_df

    def typical_batch(self) -> DataFrame:
        """Sample up to a full batch of the available files as a static DataFrame for hot key detection."""
        reader = self.workspace.spark.read.schema(SCHEMAS[self.table])
        landing_df = reader.parquet(self.path)
        files = sorted(map(unquote, landing_df.inputFiles()))
        stride = math.ceil(len(files) / FILES_PER_BATCH)
        return reader.parquet(*files[::stride]) if stride > 1 else landing_df


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_codes = batch[key].dictionary_encode("encode").indices.to_numpy()
        yield batch.take(np.unique(key_codes, return_index=True)[1])
