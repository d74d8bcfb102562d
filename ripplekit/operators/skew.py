"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from statistics import median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from ripplekit.session import max_rows_per_task, min_rows_per_task

SALT_COLUMN = "_salt"

# The number of hash buckets per partition used to count keys, and the cap on the total.
_BUCKETS_PER_PARTITION = 64
_MAX_BUCKETS = 2**18

# Each slice of a hot key is capped at this fraction of a balanced partition, and at the per-task row limit.
_SLICE_PARTITION_FRACTION = 1 / 8


@dataclass(frozen=True)
class HotKeys:
    """The number of slices (salt values) for the keys in each skewed hash bucket.

    Rows are counted by bucket rather than by key, so almost all aggregation happens map-side and the result
    size is bounded regardless of key cardinality.
    """

    key_types: Sequence[DataType]
    n_buckets: int
    slices: Mapping[int, int]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        n_partitions: int | None = None,
        max_rows_per_key: int | None = None,
        min_tasks: int = 1,
    ) -> HotKeys | None:
        """Find keys with more rows than both a balanced partition and ``min_tasks`` tasks, or return None.

        Skew is measured as a bucket's excess over the median bucket, which on a very large table can itself exceed
        a partition. The scan is skipped if ``max_rows_per_key`` is given and low enough to rule out skew.
        """
        spark = df.sparkSession
        min_skew_threshold = min_tasks * min_rows_per_task(spark)
        if max_rows_per_key is not None and max_rows_per_key <= min_skew_threshold:
            return None
        n_partitions = n_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        n_buckets = min(n_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
        bucketing = cls([df.schema[key].dataType for key in keys], n_buckets, {})
        counts = dict(df.groupBy(bucketing._bucket(keys)).count().collect())
        median_count = median_low(counts.get(bucket, 0) for bucket in range(n_buckets))
        skew_threshold = max(sum(counts.values()) / n_partitions, min_skew_threshold)
        rows_per_slice = min(
            skew_threshold * _SLICE_PARTITION_FRACTION, max_rows_per_task(spark)
        )
        slices = {
            bucket: math.ceil((n - median_count) / rows_per_slice)
            for bucket, n in counts.items()
            if n - median_count > skew_threshold
        }
        return cls(bucketing.key_types, bucketing.n_buckets, slices) if slices else None

    def contain(self, keys: Sequence[str]) -> Column:
        """Return whether a row's key falls in a skewed bucket."""
        return self._bucket(keys).isin(list(self.slices))

    def scatter(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salts. The salt depends only on the row, so retries are deterministic."""
        hashable_cols = (
            f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype
        )
        salt = when(
            self.contain(keys), pmod(F.hash(*hashable_cols), self._n_slices(keys))
        ).otherwise(0)
        return df.withColumn(SALT_COLUMN, salt)

    def replicate(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        max_salt = when(self.contain(keys), self._n_slices(keys) - 1).otherwise(0)
        return lookup_df.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))

    def _bucket(self, keys: Sequence[str]) -> Column:
        cast_keys = (
            col(key).try_cast(key_type)
            for key, key_type in zip(keys, self.key_types, strict=True)
        )
        return pmod(xxhash64(*cast_keys), self.n_buckets).cast("int")

    def _n_slices(self, keys: Sequence[str]) -> Column:
        return create_map(*map(lit, chain.from_iterable(self.slices.items())))[
            self._bucket(keys)
        ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, which has few rows per key.

    A lookup table within the broadcast threshold is left for Spark to broadcast; otherwise hot keys are salted.
    Detecting them scans the key columns of ``df``, or of ``keys_like``, an optional cheaper source with a similar
    key distribution. Duplicate rows get the same salt, so deduplicate or pre-aggregate them first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would keep the copies that salting makes of the table"
        )
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (
        None
        if _fits_broadcast(lookup_df)
        else HotKeys.find(df if keys_like is None else keys_like, keys)
    )
    if hot_keys is None:
        return df.join(lookup_df, keys, how)
    return (
        hot_keys.scatter(df, keys)
        .join(hot_keys.replicate(lookup_df, keys), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Apply the Spark planner's broadcast size check, for which PySpark has no public API."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
