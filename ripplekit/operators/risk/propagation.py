"""Iterative risk propagation, run until convergence.

In each round, (1) nodes whose pending risk exceeds the threshold convert it to a per-transaction share,
(2) flagged channels send their share along their routes, (3) recipients that exist and are not whitelisted add
the received amount to their score and store it as their new pending risk, and (4) the flags are cleared.

Users and devices are nodes of a single graph, with devices using only the device channel. The routes and the
stored scoring of all nodes are partitioned once and never reshuffled. The iteration *state* has rows only for
nodes affected by the propagation, and each node preserves its row by sending a message to itself. A round
therefore takes one shuffle, whose size scales with the number of affected nodes rather than the size of the
graph, and several rounds can run as one Spark job.

Most affected nodes quickly become idle. When a checkpoint contains many idle rows, they are *offloaded*: they
overwrite their nodes' stored scoring and are removed from the state, so later rounds shuffle only active rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    getbit,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    nvl2,
    positive,
    rint,
    sequence,
    struct,
    when,
    zip_with,
)

from ripplekit.functions.numeric import or_zero
from ripplekit.operators.frames import union_all
from ripplekit.operators.graph.adjacency import Adjacency, pinned
from ripplekit.operators.lineage import (
    CheckpointedLoop,
    materialize,
    materialize_with_count,
)
from ripplekit.operators.risk.edges import (
    device_node,
    compute_divisors,
    id_of,
    is_user,
    user_node,
)
from ripplekit.operators.risk.rules import (
    PropagationRules,
    exceeds,
    is_whitelisted,
    share_of,
)
from ripplekit.operators.risk.scoring import (
    DEVICE_CHANNELS,
    USER_CHANNELS,
    Channel,
    stored,
    update_scoring,
)
from ripplekit.session import min_rows_per_task

CHANNELS = tuple(USER_CHANNELS)
ROUNDS_PER_SAVE = 5

_VALUE_FIELDS = ("score", "share", "pending")

# Columns looked up from the node table each round: whether the node accepts risk, and each channel's route entry count.
_STATIC_COLUMNS = ["node", "accepts", *(f"{channel}_divisor" for channel in CHANNELS)]

# Columns carried between rounds. ``shared_in`` is the last round in which the node recomputed its shares,
# and ``reached_in`` is the last round in which a channel was sent a message.
_STATE_COLUMNS = [
    "shared_in",
    *(
        f"{channel}_{field}"
        for channel in CHANNELS
        for field in (*_VALUE_FIELDS, "reached_in")
    ),
]

# Each channel also tracks the total risk it forwarded (``passed``) and two bitsets: the rounds in which it sent
# (0 for a stored share sent undivided), and the rounds in which it had received that risk (0 for its initial risk).
_ROUND_BITSETS = ("sent_in", "sent_from")
_BITS_PER_WORD = 64

# Offloading requires a full scan of the nodes, so it is deferred until idle state rows reach this fraction of all nodes.
_MIN_IDLE_FRACTION_TO_OFFLOAD = 1 / 8
_IDLE_STATE_PREFIX = "resting_after_"


@dataclass(frozen=True)
class PropagationResult:
    """The result of a propagation run starting from ``start_users`` and ``start_devices``.

    ``state`` has one row per affected ``node``. ``counts`` holds the metrics of each checkpointed round.
    """

    start_users: DataFrame
    start_devices: DataFrame
    state: DataFrame
    counts: list[dict]

    @property
    def n_rounds(self) -> int:
        """The number of rounds run, excluding any no-op rounds after convergence."""
        return self.counts[-1]["last_sharing_round"] or 1

    def users(self, *, changed_only: bool = False) -> DataFrame:
        """Return the updated user table, or only the affected rows if ``changed_only`` is set."""
        return self._apply(
            self.start_users, "user_id", is_user(), USER_CHANNELS, changed_only
        )

    def devices(self, *, changed_only: bool = False) -> DataFrame:
        """Return the updated device table, or only the affected rows if ``changed_only`` is set."""
        return self._apply(
            self.start_devices, "device_id", ~is_user(), DEVICE_CHANNELS, changed_only
        )

    def reached_over_transfers(self) -> DataFrame:
        """Return the ``user_id`` of every existing user reached via transfers, including whitelisted users."""
        return self.state.filter("transfer_reached_in IS NOT NULL").select(
            id_of().alias("user_id")
        )

    def log(self) -> DataFrame:
        """Return the propagation log: (node, channel, divisor, passed, last_received, sends).

        Each element of ``sends`` records that risk from round ``received`` (0 for initial risk) was forwarded in
        round ``sent``. It was split across the transactions if ``divided``, and otherwise sent in full on each.
        """

        def decode_rounds(channel: str, name: str) -> Column:
            words = [
                col(column)
                for column in self.state.columns
                if column.startswith(f"{channel}_{name}_")
            ]
            return _decode_bitset(words, col("round_no"))

        def build_send_event(sent_round: Column, received_round: Column) -> Column:
            return struct(
                received_round.alias("received"),
                greatest(sent_round, lit(1)).alias("sent"),
                (sent_round > 0).alias("divided"),
            )

        channel_logs = (
            struct(
                lit(channel).alias("channel"),
                *(
                    col(f"{channel}_{name}").alias(name)
                    for name in ("divisor", "passed")
                ),
                col(f"{channel}_reached_in").alias("last_received"),
                zip_with(
                    *(decode_rounds(channel, name) for name in _ROUND_BITSETS),
                    build_send_event,
                ).alias("sends"),
            )
            for channel in CHANNELS
        )
        return self.state.select("node", inline(array(*channel_logs))).fillna(
            {"passed": 0.0}
        )

    def _apply(
        self,
        table: DataFrame,
        key: str,
        node_filter: Column,
        channels: Mapping[str, Channel],
        changed_only: bool,
    ) -> DataFrame:
        updates = {channel.flag: lit(0) for channel in channels.values()}
        for name, channel in channels.items():
            updates |= {
                getattr(channel, field): col(f"{name}_{field}")
                for field in _VALUE_FIELDS
            }
        affected_nodes = self.state.filter(node_filter).withColumn(key, id_of())
        joined = table.join(affected_nodes, key, "inner" if changed_only else "left")
        was_flagged = lit(1).isin(
            *(stored(channel.flag) for channel in channels.values())
        )
        should_update = isnotnull("node") & (col("accepts") | was_flagged)
        return update_scoring(joined, should_update, updates).select(*table.columns)


def propagate(
    users: DataFrame,
    devices: DataFrame,
    routes: DataFrame | Adjacency,
    rules: PropagationRules = PropagationRules(),
    loop: CheckpointedLoop | None = None,
    rounds_per_save: int = ROUNDS_PER_SAVE,
) -> PropagationResult:
    """Build a risk graph and call `RiskGraph.run` on it once."""
    with risk_graph(users, devices, routes) as graph:
        return graph.run(rules, loop, rounds_per_save)


@contextmanager
def risk_graph(
    users: DataFrame, devices: DataFrame, routes: DataFrame | Adjacency
) -> Iterator[RiskGraph]:
    """Cache the stored scoring for reuse across runs, along with the `build_risk_routes` output unless already partitioned."""
    nodes, n_nodes = materialize_with_count(_nodes(users, devices))
    with ExitStack() as cleanup:
        if isinstance(routes, DataFrame):
            routes = cleanup.enter_context(pinned(routes))
        cleanup.enter_context(routes.looping())
        divisors = compute_divisors(routes.edges).toDF(
            "node", *(f"{channel}_divisor" for channel in CHANNELS)
        )
        nodes = nodes.join(divisors.hint("shuffle_hash"), "node", "left").persist()
        cleanup.callback(nodes.unpersist)
        yield RiskGraph(users, devices, routes, nodes, n_nodes)


@dataclass(frozen=True)
class RiskGraph:
    """Co-partitioned routes and cached nodes."""

    users: DataFrame
    devices: DataFrame
    routes: Adjacency
    nodes: DataFrame
    n_nodes: int

    def run(
        self,
        rules: PropagationRules = PropagationRules(),
        loop: CheckpointedLoop | None = None,
        rounds_per_save: int = ROUNDS_PER_SAVE,
    ) -> PropagationResult:
        """Propagate risk until no node's pending risk exceeds the threshold, or ``rules.max_rounds`` is reached.

        The first round always runs, as flags may already be set. A resumable ``loop`` continues from its
        last checkpoint.
        """
        if rounds_per_save < 1:
            raise ValueError("rounds_per_save must be at least 1")
        loop = loop or CheckpointedLoop(self.nodes.sparkSession)
        state = _PropagationRound(self, rules).repeat(loop, rounds_per_save)
        return PropagationResult(self.users, self.devices, state, loop.history)


class _PropagationRound:
    """The steps of a propagation round for one set of rules. Column expressions are built once and reused each round."""

    def __init__(self, graph: RiskGraph, rules: PropagationRules):
        self._rules = rules
        self._routes = graph.routes
        self._size = F.abs if rules.signed else positive
        self._words = range(rules.max_rounds // _BITS_PER_WORD + 1)
        self._logged = {f"{channel}_passed": "double" for channel in CHANNELS} | {
            f"{channel}_{name}_{word}": "bigint"
            for channel in CHANNELS
            for name in _ROUND_BITSETS
            for word in self._words
        }
        self._remembered = ["round_no", *_STATE_COLUMNS, *self._logged]
        missing_columns = {
            name: "int"
            for name in self._remembered
            if f"stored_{name}" not in graph.nodes.columns
        } | self._logged
        null_columns = {
            f"stored_{name}": lit(None).cast(dtype)
            for name, dtype in missing_columns.items()
        }
        self._nodes = graph.nodes.withColumns(
            {"accepts": ~(col("whitelisted") & rules.honour_whitelist), **null_columns}
        )
        offload_threshold = graph.n_nodes * _MIN_IDLE_FRACTION_TO_OFFLOAD
        self._least_resting = max(
            offload_threshold, min_rows_per_task(graph.nodes.sparkSession)
        )
        max_pending = greatest(
            *(self._size(f"{channel}_pending") for channel in CHANNELS)
        )
        self._is_active = col("accepts") & exceeds(max_pending, rules.pending_threshold)
        self._may_send = self._is_active | col("transfer_flag") | col("device_flag")
        self._deciding, self._sharing = (
            self._deciding_columns(),
            self._sharing_columns(),
        )
        self._carries, self._mail = self._mail_columns()
        self._receiving = self._receiving_columns()

    def repeat(self, loop: CheckpointedLoop, rounds_per_save: int) -> DataFrame:
        """Run rounds until convergence or the round limit, and return the final state."""
        message_metrics = self._mail_counts()
        state_metrics = self._state_counts()
        state = loop.state(self._first_state())
        nodes, cached_dfs = (
            reduce(self._settle, loop.constants(_IDLE_STATE_PREFIX), self._nodes),
            [],
        )
        try:
            while n_rounds := min(rounds_per_save, self._rules.max_rounds - loop.step):
                if loop.history and loop.history[-1]["is_quiet"]:
                    break
                if (
                    loop.history
                    and loop.history[-1].get("n_idle", 0) >= self._least_resting
                ):
                    idle_state = state.filter(~self._is_active).select(
                        "node", *self._remembered
                    )
                    nodes = self._settle(
                        nodes,
                        loop.constant(f"{_IDLE_STATE_PREFIX}{loop.step}", idle_state),
                    )
                    state = state.filter(self._is_active)
                if not any(nodes is cached for cached in (self._nodes, *cached_dfs)):
                    cached_dfs.append(nodes.persist())
                for _ in range(n_rounds - 1):
                    state = self.receive(self.send(self.share(state)), nodes)
                messages = loop.measure(self.send(self.share(state)), *message_metrics)
                state = loop.save(
                    loop.measure(self.receive(messages, nodes), *state_metrics),
                    n_rounds,
                )
                if len(cached_dfs) > 1:
                    cached_dfs.pop(0).unpersist()
            return (
                state
                if nodes is self._nodes
                else materialize(self._touched(self._settle(nodes, state)))
            )
        finally:
            for cached in cached_dfs:
                cached.unpersist()

    def share(self, state: DataFrame) -> DataFrame:
        """Compute shares (step 1). A channel's ``offer`` is its share if it is about to send, and null otherwise."""
        return state.select("*", *self._deciding).select(*self._sharing)

    def send(self, shares: DataFrame) -> DataFrame:
        """Send and aggregate messages (step 2).

        A channel's ``added`` is null if nothing was sent. Unlike 0, null leaves pending risk unchanged.
        """
        messages = self._routes.join(shares, "left").filter(self._carries)
        return messages.groupBy(coalesce("dst", "node").alias("node")).agg(*self._mail)

    def receive(self, messages: DataFrame, nodes: DataFrame) -> DataFrame:
        """Apply messages and clear flags (steps 3 and 4). Recipients without a state row are initialized from ``nodes``."""
        return (
            messages.hint("shuffle_hash").join(nodes, "node").select(*self._receiving)
        )

    def _settle(self, nodes: DataFrame, state_rows: DataFrame) -> DataFrame:
        """Merge ``state_rows`` into ``nodes``, overwriting the stored values of matching nodes."""
        updates = (
            state_rows.groupBy("node")
            .agg(*(F.max(name).alias(name) for name in self._remembered))
            .hint("shuffle_hash")
        )
        merged_columns = {
            f"stored_{name}": coalesce(name, f"stored_{name}")
            for name in self._remembered
        }
        return nodes.join(updates, "node", "left").select(
            *_build_projection(_STATIC_COLUMNS, merged_columns)
        )

    def _touched(self, nodes: DataFrame) -> DataFrame:
        """Return the state rows that have been merged into ``nodes``."""
        state_columns = {name: col(f"stored_{name}") for name in self._remembered}
        return nodes.filter("stored_round_no IS NOT NULL").select(
            *_build_projection(_STATIC_COLUMNS, state_columns)
        )

    def _first_state(self) -> DataFrame:
        renamed = self._nodes.toDF(
            *(name.removeprefix("stored_") for name in self._nodes.columns)
        )
        initial_log_columns = {
            name: lit(0).cast(dtype) for name, dtype in self._logged.items()
        }
        return renamed.filter(self._may_send).withColumns(
            {"round_no": lit(0), **initial_log_columns}
        )

    def _deciding_columns(self) -> list[Column]:
        """Build the columns that indicate whether a node divides its pending risk and which of its channels send."""
        columns = {"divides": self._is_active}
        for channel in CHANNELS:
            share_size = self._size(
                share_of(f"{channel}_pending", f"{channel}_divisor")
            )
            flag = when(
                self._is_active, exceeds(share_size, self._rules.share_threshold)
            )
            columns[f"{channel}_sends"] = flag.otherwise(col(f"{channel}_flag"))
        return _build_projection([], columns)

    def _sharing_columns(self) -> list[Column]:
        def if_dividing(value: Column | float, otherwise: Column | float) -> Column:
            return when(col("divides"), value).otherwise(otherwise)

        round_no = col("round_no") + 1
        columns = {
            "round_no": round_no,
            "shared_in": if_dividing(round_no, col("shared_in")),
        }
        for channel in CHANNELS:
            share, pending, should_send = (
                col(f"{channel}_{name}") for name in ("share", "pending", "sends")
            )
            columns[f"{channel}_share"] = if_dividing(
                share_of(pending, f"{channel}_divisor"), share
            )
            columns[f"{channel}_pending"] = if_dividing(0.0, pending)
            columns[f"{channel}_offer"] = when(should_send, columns[f"{channel}_share"])
            log_deltas = {f"{channel}_passed": if_dividing(pending, 0.0)}
            bit_indices = if_dividing(round_no, 0), or_zero(f"{channel}_reached_in")
            for name, bit_index in zip(_ROUND_BITSETS, bit_indices, strict=True):
                log_deltas |= {
                    f"{channel}_{name}_{word}": _bit_in_word(bit_index, word)
                    for word in self._words
                }
            columns |= {
                name: or_zero(name) + when(should_send, delta).otherwise(0)
                for name, delta in log_deltas.items()
            }
        return _build_projection([*_STATIC_COLUMNS, *_STATE_COLUMNS], columns)

    def _mail_columns(self) -> tuple[Column, list[Column]]:
        """Build the filter for routes that carry a message, and the per-recipient aggregations.

        A node sends its state to itself on the route with a null ``dst``, which the outer join supplies if it has no routes.
        """
        is_self_message = isnull("dst")
        amounts = {
            f"{channel}_added": col(f"{channel}_offer") * col(f"{channel}_entries")
            for channel in CHANNELS
        }
        return is_self_message | isnotnull(coalesce(*amounts.values())), [
            F.max("round_no").alias("round_no"),
            *(
                F.sum(when(~is_self_message, amount)).alias(name)
                for name, amount in amounts.items()
            ),
            *(
                F.max(when(is_self_message, col(name))).alias(name)
                for name in (*_STATE_COLUMNS, *self._logged)
            ),
        ]

    def _receiving_columns(self) -> list[Column]:
        def coalesce_with_stored(name: str) -> Column:
            return coalesce(name, f"stored_{name}")

        columns = {
            name: coalesce_with_stored(name) for name in ("shared_in", *self._logged)
        }
        score_deltas = []
        for channel in CHANNELS:
            score, share, pending = (
                coalesce_with_stored(f"{channel}_{field}") for field in _VALUE_FIELDS
            )
            accepted = when(col("accepts"), col(f"{channel}_added"))
            score_deltas.append(or_zero(accepted))
            columns |= {
                f"{channel}_score": score + score_deltas[-1],
                f"{channel}_share": share,
                f"{channel}_pending": coalesce(accepted, pending),
                f"{channel}_flag": lit(False),
                f"{channel}_reached_in": nvl2(
                    f"{channel}_added",
                    "round_no",
                    coalesce_with_stored(f"{channel}_reached_in"),
                ),
            }
        columns["gained"] = sum(score_deltas)
        return _build_projection([*_STATIC_COLUMNS, "round_no"], columns)

    @staticmethod
    def _mail_counts() -> list[Column]:
        """Build the recipient counts, which include unknown nodes, whitelisted nodes and nodes that were sent 0."""
        via_payments = isnotnull("device_added")
        return [
            count("transfer_added").alias("transfer_recipients"),
            count_if(via_payments & is_user()).alias("payment_recipients"),
            count_if(via_payments & ~is_user()).alias("device_recipients"),
        ]

    def _state_counts(self) -> list[Column]:
        has_shared = col("shared_in") == col("round_no")
        return [
            count_if(has_shared & is_user()).alias("users_sharing"),
            count_if(has_shared & ~is_user()).alias("devices_sharing"),
            or_zero(F.sum("gained")).alias("score_added"),
            (count_if(self._is_active) == 0).alias("is_quiet"),
            count_if(~self._is_active).alias("n_idle"),
            F.max("shared_in").alias("last_sharing_round"),
        ]


def _bit_in_word(bit_index: Column, word_index: int) -> Column:
    """Return the mask for ``bit_index`` in the given word, or 0 if it is out of range. Shifts are modulo the word width."""
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    return when(
        bit_index.between(
            word_index * _BITS_PER_WORD, (word_index + 1) * _BITS_PER_WORD - 1
        ),
        mask,
    ).otherwise(0)


def _decode_bitset(words: Sequence[Column], max_index: Column) -> Column:
    """Return the indices of the set bits in ascending order.

    Most bitsets have at most one bit set, so a fast path handles them without scanning every bit.
    """
    n_set_bits = sum(map(bit_count, words))
    single_bit_indices = (
        rint(log2(F.abs(word.cast("double")))) + i * _BITS_PER_WORD
        for i, word in enumerate(words)
    )
    scanned_indices = F.filter(
        sequence(lit(0), max_index),
        lambda n: getbit(
            array(*words)[(n / _BITS_PER_WORD).cast("int")], n % _BITS_PER_WORD
        )
        == 1,
    )
    return (
        when(n_set_bits == 0, array())
        .when(n_set_bits == 1, array(coalesce(*single_bit_indices).cast("int")))
        .otherwise(scanned_indices)
    )


def _build_projection(
    passthrough: Sequence[str], computed: Mapping[str, Column]
) -> list[Column]:
    unchanged = [col(name) for name in passthrough if name not in computed]
    return unchanged + [column.alias(name) for name, column in computed.items()]


def _nodes(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Flatten and union users and devices into one node table, filling nulls with 0 or false."""

    def flatten_scoring(channels: Mapping[str, Channel]) -> Iterator[Column]:
        for name, channel in channels.items():
            yield from (
                stored(getattr(channel, field)).alias(f"stored_{name}_{field}")
                for field in _VALUE_FIELDS
            )
            yield (stored(channel.flag) == 1).alias(f"stored_{name}_flag")

    nodes = union_all(
        users.select(
            user_node().alias("node"),
            is_whitelisted().alias("whitelisted"),
            *flatten_scoring(USER_CHANNELS),
        ),
        devices.select(device_node().alias("node"), *flatten_scoring(DEVICE_CHANNELS)),
    )
    return nodes.fillna(0.0).fillna(False)
