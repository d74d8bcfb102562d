"""Document collections backed by any Spark data source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's default JSON formats truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class DocumentCollection:
    """A directory of JSON documents, or a collection in another data source selected by ``format``.

    Put connection details and credentials in ``options``, which is excluded from ``repr`` to keep it out of logs.
    """

    location: str | None
    format: str = "json"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def save(self, documents: DataFrame, mode: str = "error") -> None:
        """Write documents using a Spark save mode: ``overwrite``, ``append``, ``ignore`` or ``error``."""
        documents.write.format(self.format).options(**self._options()).mode(mode).save(
            self.location
        )

    def load(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read all documents, failing on a schema mismatch instead of returning a row of nulls."""
        reader = (
            spark.read.format(self.format).schema(schema).option("mode", "FAILFAST")
        )
        return reader.options(**self._options()).load(self.location)

    def _options(self) -> dict[str, str]:
        return {
            **(_LOSSLESS_JSON_OPTIONS if self.format == "json" else {}),
            **self.options,
        }
