"""Global row indexing and top-k selection without moving the whole table to a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from ripplekit.functions.draws import uniform
from ripplekit.operators.frames import create_small_dataframe
from ripplekit.session import partitions_for

# Split the sort key into several ranges per task so that hash partitioning balances the load.
_RANGES_PER_TASK = 16
_MAX_RANGES = 2**16


def add_ordered_index(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Add a zero-based ``place`` index ordered by a unique numeric ``key``. ``n_rows`` only affects partitioning."""
    n_ranges = _range_count(df, n_rows)
    quantiles = df.approxQuantile(
        key, [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed_df = Bucketizer(splits=splits, inputCol=key, outputCol="_range").transform(
        df
    )
    return _index_rows_by_range(
        bucketed_df.withColumn("_range", col("_range").cast("int")), [key]
    )


def add_shuffled_index(
    df: DataFrame, key: str, n_rows: int, seed: int, name: str
) -> DataFrame:
    """Add a zero-based ``place`` index in a random order determined only by ``seed``, ``name`` and the keys."""
    sort_key = uniform(key, seed, name)
    return _index_rows_by_range(
        df.withColumn("_range", (sort_key * _range_count(df, n_rows)).cast("int")),
        [sort_key, key],
    )


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows overall or per group, with a one-based rank in ``place``.

    Spark applies the limit to each partition before the shuffle, so skewed groups are not a bottleneck.
    """
    if not within:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def _range_count(df: DataFrame, n_rows: int) -> int:
    return min(partitions_for(df.sparkSession, n_rows) * _RANGES_PER_TASK, _MAX_RANGES)


def _index_rows_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Number the rows within each range, then offset them by the total row count of preceding ranges.

    The offsets table has at most ``_MAX_RANGES`` rows, so it is safe to broadcast.
    """
    row_counts = dict(sorted(df.groupBy("_range").count().collect()))
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=0))
    offsets_df = broadcast(
        create_small_dataframe(df.sparkSession, offsets, "_range INT, _offset BIGINT")
    )
    numbered_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    )
    indexed_df = numbered_df.join(offsets_df, "_range").withColumn(
        "place", col("_offset") + col("place") - 1
    )
    return indexed_df.drop("_range", "_offset")
