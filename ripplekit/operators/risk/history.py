"""Propagation history: how much risk each node sent, and when, across all runs since the last full run.

There is one row per run and participating slot, i.e. (channel, node) pair. A logical *time* is the run's ``began``
plus a round number. The history is used to trace risk later, to retract it or redistribute it over more transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_max,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    size,
    struct,
    transform,
    when,
)

from ripplekit.operators.risk.edges import user_node
from ripplekit.operators.risk.propagation import PropagationResult
from ripplekit.operators.risk.steps import is_freshly_imported

SLOT_COLUMNS = ("channel", "node")
HISTORY_SCHEMA = (
    "began BIGINT, channel STRING, node STRING, imported BOOLEAN, passed DOUBLE, last_received INT,"
    " sends ARRAY<STRUCT<received: INT, sent: INT, divided: BOOLEAN>>"
)

NEVER = 2**63 - 1
_TIME_STEPS_PER_RUN = 2**32


def record(result: PropagationResult, run_number: int) -> DataFrame:
    """Build the history rows for one run. ``imported`` marks the labels whose own risk seeded the run."""
    labels = result.start_users.filter(is_freshly_imported()).select(
        user_node().alias("node"), lit(True)
    )
    log = result.log().join(labels.toDF("node", "imported"), "node", "left")
    run_start = lit(run_number * _TIME_STEPS_PER_RUN).cast("bigint").alias("began")
    participants = log.filter(
        col("imported") | isnotnull("last_received") | (size("sends") > 0)
    )
    return participants.select(
        run_start, *SLOT_COLUMNS, "imported", "passed", "last_received", "sends"
    )


def build_correction_rows(changes: DataFrame) -> DataFrame:
    """Build history rows that belong to no run and only adjust the ``passed`` totals of the given slots."""
    empty_history = changes.sparkSession.createDataFrame([], HISTORY_SCHEMA).limit(0)
    return empty_history.unionByName(
        changes.select(*SLOT_COLUMNS, "passed"), allowMissingColumns=True
    )


def imports(history: DataFrame) -> DataFrame:
    """Return (channel, node, time) for each label's latest import."""
    return (
        history.filter("imported")
        .groupBy(*SLOT_COLUMNS)
        .agg(F.max("began").alias("time"))
    )


def get_send_intervals(history: DataFrame) -> DataFrame:
    """Return (channel, node, since, until, divided): risk a slot received from ``since`` onward was sent at ``until``.

    Risk received outside these intervals was overwritten. For risk that is still pending, ``until`` is `NEVER`.
    """
    slot_window = Window.partitionBy(*SLOT_COLUMNS).orderBy("began")
    run_start = col("began")
    last_event = run_start + greatest(lit(0), "last_received", array_max("sends.sent"))
    carryover_since = when(col("imported"), run_start).otherwise(
        lag(last_event, 1, -NEVER).over(slot_window)
    )
    runs = history.filter("began IS NOT NULL").withColumns(
        {
            "left_over_since": carryover_since,
            "is_latest": isnull(lead("began").over(slot_window)),
        }
    )

    def build_interval(since, until, divided):
        return struct(
            since.alias("since"), until.alias("until"), divided.alias("divided")
        )

    def to_interval(send):
        since = when(send.received > 0, run_start + send.received).otherwise(
            col("left_over_since")
        )
        return build_interval(since, run_start + send.sent, send.divided)

    pending_interval = when(
        col("is_latest"), build_interval(last_event, lit(NEVER), lit(False))
    )
    return runs.select(
        *SLOT_COLUMNS,
        inline(
            array_compact(
                array_append(transform("sends", to_interval), pending_interval)
            )
        ),
    )
