"""ORC storage for token ids, supporting parallel scans and lookups by document.

ORC stores the ids of all lists as one run-length encoded integer stream per stripe. Stripes are read
independently, and a row index with min/max statistics and Bloom filters on ``doc_id`` lets readers skip stripes
and row groups that cannot contain the requested documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, spark_partition_id

from ripplekit.llm.texts import (
    DOCUMENT_KEYS,
    iter_chunks,
    text_key,
    total_bytes,
    valid_text,
)
from ripplekit.llm.tokens import ENCODING_CHUNK_BYTES, encoder_factory
from ripplekit.operators.frames import create_small_dataframe
from ripplekit.session import sql_settings

# Cap the shard count so the shard table stays small enough to collect and broadcast. Larger inputs get larger shards.
MAX_SHARDS = 2**20

_DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, shard INT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)
_SHARDS_SCHEMA = "shard INT, first_token BIGINT"


@dataclass(frozen=True)
class TokenFileLayout:
    """ORC layout settings. Each shard is one file, and the row index has one entry per row group."""

    text_bytes_per_shard: int = 2**27
    stripe_bytes: int = 2**23
    rows_per_group: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",  # Enables RLEv2 integer encoding
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_group,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``folder`` must not already contain token files. The ORC shards are written to its ``documents`` subfolder, and
    each shard's starting token offset to ``shards``. Reading requires ``shards``, which is written last, so a failed
    job never exposes partial output.

    Null text is treated as empty and encodes to just ``end_id``. Every row is written, including duplicates. Rows
    that share an id are ordered by the CRC-32 of their text, and null ids sort last. Other columns are ignored.
    """
    spark = documents.sparkSession
    make_encoder = encoder_factory(spark, vocabulary, end_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = make_encoder(), 0
        for batch in batches:
            for chunk in iter_chunks(batch, batch["text"], ENCODING_CHUNK_BYTES):
                token_ids = encoder.encode(chunk["text"])
                offsets = tokens_written + token_ids.offsets.to_numpy().astype(np.int64)
                tokens_written = offsets[-1]
                columns = [
                    chunk["doc_id"],
                    chunk["shard"],
                    offsets[:-1],
                    np.diff(offsets),
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "n_tokens", "ids"]
                )

    required_shards = math.ceil(total_bytes(documents) / layout.text_bytes_per_shard)
    n_shards = min(
        max(required_shards, spark.sparkContext.defaultParallelism), MAX_SHARDS
    )
    texts = documents.select(
        col("doc_id").cast("long"), text_key().alias("text_key"), "text"
    )
    sort_keys = [asc_nulls_last(column) for column in DOCUMENT_KEYS]
    shards = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards = shards.select(
        "doc_id", spark_partition_id().alias("shard"), valid_text().alias("text")
    )
    with sql_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": ENCODING_CHUNK_BYTES}
    ):
        shards.mapInArrow(encode_batches, _DOCUMENTS_SCHEMA).write.options(
            **layout.writer_options()
        ).orc(f"{folder}/documents")

    tokens_per_shard = dict(
        sorted(
            _read_documents(spark, folder)
            .groupBy("shard")
            .agg(F.sum("n_tokens"))
            .collect()
        )
    )
    shard_offsets = zip(
        tokens_per_shard, accumulate(tokens_per_shard.values(), initial=0)
    )
    create_small_dataframe(spark, shard_offsets, _SHARDS_SCHEMA).coalesce(1).write.orc(
        f"{folder}/shards"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for all documents, or only those in ``doc_ids``.

    ``start`` is the global token offset. Other filters on ``doc_id`` are also pushed down to the ORC indexes.
    """
    documents = _read_documents(spark, folder)
    if doc_ids is not None:
        documents = documents.filter(col("doc_id").isin(list(doc_ids)))
    shard_offsets = broadcast(
        spark.read.schema(_SHARDS_SCHEMA).orc(f"{folder}/shards")
    )  # At most MAX_SHARDS rows
    start = col("first_token") + col("offset")
    return documents.join(shard_offsets, "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{folder}/documents")
