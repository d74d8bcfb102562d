"""Operations on score vectors stored as a DataFrame column."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from ripplekit.functions.numeric import or_zero
from ripplekit.operators.lineage import materialize
from ripplekit.operators.skew import salted_join

# Final scores below this threshold are reported as 0.
SCORE_FLOOR = 1e-30


def normalize(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str] = (),
    norm: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Divide a column by the sum (or another ``norm``) of its absolute values, globally or per group.

    An all-zero vector is left unchanged.
    """
    norms = df.groupBy(*group_cols).agg(norm(F.abs(column)).alias("_norm"))
    # Materialize the norms so Spark knows whether they are small enough to broadcast and avoid a shuffle.
    with_norm = (
        salted_join(df, materialize(norms), group_cols)
        if group_cols
        else df.withColumn("_norm", norms.scalar())
    )
    return with_norm.withColumn(column, or_zero(try_divide(column, "_norm"))).drop(
        "_norm"
    )
