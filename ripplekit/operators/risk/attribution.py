"""Attribution of propagated risk to its source labels.

Thresholds depend only on totals, so one regular propagation run determines which received amounts each node
forwards in each round. Given that log, each label's contribution propagates linearly. Tracking every contribution
would cross join all labels upstream of a high-degree device with all its users, so small messages are pruned and
replaced by an upper bound on any one of them, which propagates like a contribution. This gives each user a
guaranteed error bound. For users whose bound is too large, only their upstream subgraph is recomputed at a finer
resolution, and the last few are computed exactly with a backward pass.

A *slot* is a (channel, node) pair, where the node is a user or device.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    call_function,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    size,
    substr,
    substring,
    when,
)

from ripplekit.functions.numeric import or_zero
from ripplekit.operators.frames import union_all
from ripplekit.operators.graph.adjacency import Adjacency, pinned
from ripplekit.operators.lineage import (
    CheckpointedLoop,
    materialize,
    materialize_with_count,
    create_scratch_folder,
    scratch_space,
)
from ripplekit.operators.risk.edges import (
    TRANSFERS,
    channel_entry_count,
    id_of,
    is_user,
    user_node,
)
from ripplekit.operators.risk.labels import with_is_label, without
from ripplekit.operators.risk.propagation import CHANNELS, propagate
from ripplekit.operators.risk.rules import PropagationRules, is_whitelisted, share_of
from ripplekit.operators.skew import salted_join
from ripplekit.session import partitions_for, sql_settings
from ripplekit.sources.buckets import read_buckets, write_buckets

# Estimated number of contributions per link, used to size partitions.
_PORTIONS_PER_LINK = 8

# Intermediate tables are mostly IDs, which zstd compresses much better than the default codec.
_SCRATCH_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def compute_direct_contributions(
    users: DataFrame, transfers: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return (user_id, label_id, n_transactions, contribution), the one-hop risk from each label to its senders.

    A whitelisted label never divides its imported share, so it contributes 1 per transaction.
    """
    accounts = with_is_label(users.select("user_id", "is_whitelist"), labels, "full")
    accounts = materialize(
        accounts.select("user_id", "is_label", is_whitelisted().alias("whitelisted"))
    )
    receivers = accounts.filter("is_label").select(
        col("user_id").alias("label_id"), "whitelisted"
    )
    edges = TRANSFERS.non_empty(transfers).withColumnsRenamed(
        {"src": "user_id", "dst": "label_id"}
    )
    pairs = materialize(
        salted_join(edges, receivers, "label_id")
        .groupBy("user_id", "label_id", "whitelisted")
        .agg(F.sum("n_entries").alias("n_transactions"))
    )
    share = when(bool_or("whitelisted"), 1.0).otherwise(
        share_of(lit(1.0), F.sum("n_transactions"))
    )
    shares = pairs.groupBy("label_id").agg(share.alias("share"))
    eligible_pairs = salted_join(
        pairs,
        accounts.filter("NOT whitelisted").select("user_id"),
        "user_id",
        "left_semi",
    )
    return salted_join(eligible_pairs, shares, "label_id", keys_like=pairs).select(
        "user_id",
        "label_id",
        "n_transactions",
        (col("share") * col("n_transactions")).alias("contribution"),
    )


def attribute_risk(
    users: DataFrame,
    devices: DataFrame,
    routes: DataFrame,
    labels: DataFrame,
    rules: PropagationRules = PropagationRules(),
    *,
    min_amount: float = 0.05,
    tolerance: float = 0.01,
    resolution: float = 1e-4,
    max_backward_users: int = 50,
) -> DataFrame:
    """Return (user_id, label_id, amount) for unlabeled users, given scores into which ``labels`` were imported.

    Amounts are never overestimated and are underestimated by at most ``tolerance``. Every pair whose exact amount
    reaches ``min_amount`` is included. The last two options affect only runtime: messages below roughly
    ``resolution`` are replaced by a bound, which is refined until at most ``max_backward_users`` remain unresolved.
    """
    if not 0 < tolerance <= min_amount:
        raise ValueError("tolerance must be positive and at most min_amount")
    with sql_settings(users.sparkSession, _SCRATCH_SETTINGS):
        users = materialize(users)
        with pinned(routes) as adjacency:
            flow = _RiskFlowSystem.of(
                propagate(users, devices, adjacency, rules).log(), adjacency, labels
            )
        unresolved = materialize(
            without(users.filter(~is_whitelisted()).select("user_id"), labels)
        )
        is_reportable = isnotnull("label_id") & (col("amount") > min_amount - tolerance)
        is_loose_bound = isnull("label_id") & (col("amount") >= tolerance)
        results = []
        while True:
            folder, candidates = create_scratch_folder(users.sparkSession), unresolved
            with scratch_space():
                amounts = materialize(
                    flow.forwards(resolution, is_reportable | is_loose_bound), folder
                )
            needs_refinement = candidates.join(
                amounts.filter(is_loose_bound), "user_id", "left_semi"
            )
            unresolved, n_unresolved = materialize_with_count(needs_refinement)
            results.append(
                salted_join(
                    amounts, without(candidates, unresolved), "user_id", "left_semi"
                )
            )
            if n_unresolved <= max_backward_users:
                break
            flow, resolution = flow.feeding(unresolved), resolution / 4
        return union_all(
            *results, *([flow.backwards(unresolved)] if n_unresolved else [])
        ).filter(is_reportable)


def _slot_key(channel: Column | str, node: Column | str) -> Column:
    """Build a slot key by prefixing the node with the channel's first letter."""
    return concat(substring(channel, 1, 1), node)


def _with_slots(users: DataFrame) -> DataFrame:
    """Explode each user into one row per channel, with its ``slot`` key."""
    return users.withColumn(
        "slot",
        explode(array(*(_slot_key(lit(channel), user_node()) for channel in CHANNELS))),
    )


def _slot_tier_key(slot: str) -> Column:
    """Build the join key for a slot's links within one ``tier``."""
    return concat_ws(" ", slot, "tier")


def _round_bit(round_no: Column | str) -> Column:
    """Return the bitmask for a round. Rounds that are 64 apart map to the same bit."""
    return call_function("shiftleft", lit(1).cast("bigint"), round_no)


def _materialize_bucketed(df: DataFrame, keys: list[str], n_buckets: int) -> DataFrame:
    """Like `materialize`, but bucket the rows by ``keys`` to preserve partitioning.

    Columns are stored under aliases because a union drops partitioning defined on a catalog table's own columns.
    """
    spark = df.sparkSession
    path = create_scratch_folder(df.sparkSession).path
    renamed_df, keys = df.toDF(*(f"stored_{name}" for name in df.columns)), [
        f"stored_{key}" for key in keys
    ]
    write_buckets(renamed_df, path, keys, n_buckets)
    schema = ", ".join(map(" ".join, renamed_df.dtypes))
    return read_buckets(spark, path, schema, keys, n_buckets).toDF(*df.columns)


def _compute_outgoing_shares(outgoing: DataFrame, resolution: float) -> DataFrame:
    """Return (node, label_id, share) for each (slot, tier) with outgoing contributions.

    A contribution is tracked in a tier if it would reach ``resolution`` at the tier's upper link weight. The rest
    are pruned into a single error bound, which increases by the largest pruned share.
    """
    share = col("amount") * col("factor")
    is_bound = isnull("label_id")
    is_tracked = ~is_bound & (share * F.pow(2.0, col("tier") + 1) >= resolution)
    bound, max_pruned = (
        or_zero(F.max(when(condition, share))) for condition in (is_bound, ~is_bound)
    )
    by_tier = outgoing.withColumn("tier", explode(sequence(lit(0), "top_tier")))
    tier_key = _slot_tier_key("slot").alias("node")
    return union_all(
        by_tier.filter(is_tracked).select(tier_key, "label_id", share.alias("share")),
        by_tier.filter(~is_tracked)
        .groupBy(tier_key)
        .agg((bound + max_pruned).alias("share")),
    )


@dataclass(frozen=True)
class _RiskFlowSystem:
    """A completed propagation run, represented as a linear system.

    ``sends`` records that the amount reaching a ``slot`` in round ``received`` (0 for the import) was forwarded in
    round ``sent``, scaled by ``factor`` per transaction. ``links`` connects slots, weighted by ``n_entries``
    transactions. A link's ``tier`` is floor(log2(n_entries)), so contributions can skip links where they are too small.
    """

    sends: DataFrame
    links: DataFrame
    imports: DataFrame
    n_rounds: int

    @classmethod
    def of(
        cls, log: DataFrame, routes: Adjacency, labels: DataFrame
    ) -> _RiskFlowSystem:
        """Build the system from a propagation log, creating links only for slots that sent risk."""
        active_routes = routes.join(
            log.filter(size("sends") > 0).select("node", "channel")
        ).filter("dst IS NOT NULL")
        links = active_routes.select(
            _slot_key("channel", "src").alias("src"),
            _slot_key("channel", "dst").alias("dst"),
            channel_entry_count().alias("n_entries"),
        )
        links = materialize(links.filter("n_entries > 0")).withColumn(
            "tier", log2("n_entries").cast("int")
        )
        tiers = links.groupBy(col("src").alias("slot")).agg(
            F.max("tier").alias("top_tier")
        )
        factor = when(col("divided"), share_of(lit(1.0), "divisor")).otherwise(1.0)
        sends = log.select(
            _slot_key("channel", "node").alias("slot"), "divisor", inline("sends")
        )
        sends = materialize(
            sends.select("slot", "received", "sent", factor.alias("factor")).join(
                tiers, "slot"
            )
        )
        imports = _with_slots(labels).withColumnRenamed("user_id", "label_id")
        return cls(sends, links, imports, sends.agg(F.max("sent")).first()[0] or 1)

    def feeding(self, users: DataFrame) -> _RiskFlowSystem:
        """Return the subgraph upstream of ``users``, which yields the same contributions for those users."""
        target_slots = _with_slots(users).select("slot")
        upstream = self.sends.limit(0)
        loop = CheckpointedLoop(users.sparkSession)
        with pinned(
            self.links.select("dst", "src").toDF("src", "dst")
        ) as reversed_links:
            for round_no in range(self.n_rounds, 0, -1):
                recipients = target_slots.union(
                    upstream.filter(col("received") == round_no).select("slot")
                ).toDF("node")
                senders = (
                    reversed_links.join(recipients)
                    .select(col("dst").alias("slot"))
                    .distinct()
                )
                sends = self.sends.filter(col("sent") == round_no).join(
                    senders, "slot", "left_semi"
                )
                upstream = loop.save(upstream.union(sends))
        links = salted_join(
            self.links, upstream.select(col("slot").alias("src")), "src", "left_semi"
        )
        links = salted_join(
            links,
            target_slots.union(upstream.select("slot")).toDF("dst"),
            "dst",
            "left_semi",
        )
        return replace(self, sends=upstream, links=materialize(links))

    def forwards(self, resolution: float, predicate: Column) -> DataFrame:
        """Run a forward pass and return the (user_id, label_id, amount) rows matching ``predicate``.

        A row with a null label holds an upper bound on how much any one label's amount is underestimated.

        Labels are encoded as surrogate keys, so ``predicate`` may only test ``label_id`` for null. Each round's
        received amounts use the same bucketing and are summed within those buckets at the end. Only amounts that
        will be forwarded are shuffled again.
        """
        spark = self.links.sparkSession
        keys = ["node", "label_id"]
        labels = self.imports.select("label_id").distinct()
        label_index = materialize(
            labels.withColumn("number", monotonically_increasing_id())
        )
        imported = self.imports.join(label_index, "label_id")
        contributions, n_imports = materialize_with_count(
            imported.selectExpr("slot", "number AS label_id", "1.0D AS amount")
        )

        round_masks = self.sends.groupBy(col("slot").alias("dst")).agg(
            bit_or(_round_bit("received")).alias("rounds")
        )
        tiered_links = self.links.select(
            _slot_tier_key("src").alias("src"), "dst", "n_entries"
        )
        link_amount = col("share") * col("n_entries")
        channel_filters = {
            name: col("dst").startswith(_slot_key(lit(name), lit("")))
            for name in CHANNELS
        }
        channel_sums = [
            F.sum(when(cond, link_amount)).alias(name)
            for name, cond in channel_filters.items()
        ]

        round_results, pending = [], []
        with pinned(salted_join(tiered_links, round_masks, "dst", "left")) as links:
            n_buckets = partitions_for(spark, links.n_edges * _PORTIONS_PER_LINK)
            with sql_settings(spark, {"spark.sql.shuffle.partitions": n_buckets}):
                for round_no in range(1, self.n_rounds + 1):
                    outgoing = salted_join(
                        contributions,
                        self.sends.filter(col("received") == round_no - 1),
                        "slot",
                    )
                    outgoing = materialize(union_all(outgoing, *pending))
                    pending = [outgoing.filter(col("sent") > round_no)]
                    shares = _compute_outgoing_shares(
                        outgoing.filter(col("sent") == round_no), resolution
                    )
                    messages = links.join_many(shares, most_per_node=n_imports)
                    is_forwarded = bool_or(
                        col("rounds").bitwiseAND(_round_bit(lit(round_no))) != 0
                    ).alias("goes_on")
                    incoming = messages.groupBy(
                        substr("dst", lit(2)).alias("node"), "label_id"
                    ).agg(*channel_sums, is_forwarded)
                    round_results.append(
                        _materialize_bucketed(incoming, keys, n_buckets)
                    )
                    contributions = (
                        round_results[-1]
                        .filter("goes_on")
                        .unpivot(keys, list(CHANNELS), "channel", "amount")
                    )
                    contributions = contributions.filter("amount IS NOT NULL")
                    contributions = contributions.select(
                        _slot_key("channel", "node").alias("slot"), "label_id", "amount"
                    )
        total = F.sum(sum(map(or_zero, CHANNELS))).alias("amount")
        amounts = (
            union_all(*round_results)
            .filter(is_user())
            .groupBy(*keys)
            .agg(total)
            .filter(predicate)
        )
        amounts = materialize(
            amounts.select(
                id_of().alias("user_id"), col("label_id").alias("number"), "amount"
            )
        )
        return salted_join(amounts, label_index, "number", "left").select(
            "user_id", "label_id", "amount"
        )

    def backwards(self, users: DataFrame) -> DataFrame:
        """Run a backward pass and return the exact (user_id, label_id, amount) for a small set of users.

        ``worth`` is the increase in a user's final risk per unit received by a slot in a given round.
        """
        loop = CheckpointedLoop(users.sparkSession)
        target_slots = _with_slots(users).withColumn("worth", lit(1.0))
        weights = target_slots.withColumn("received", lit(0)).limit(0)
        outgoing_weight = F.sum(col("worth") * col("n_entries")).alias("worth")
        incoming_weight = (col("worth") * col("factor")).alias("worth")
        sent, received = col("sent"), col("received")
        with pinned(
            self.links.select("dst", "src", "n_entries").toDF("src", "dst", "n_entries")
        ) as reversed_links:
            for round_no in range(self.n_rounds, 0, -1):
                recipients = union_all(
                    target_slots, weights.filter(received == round_no)
                ).withColumnRenamed("slot", "node")
                messages = reversed_links.join(recipients).withColumnRenamed(
                    "dst", "slot"
                )
                senders = messages.groupBy("slot", "user_id").agg(outgoing_weight)
                round_weights = senders.join(
                    self.sends.filter(sent == round_no), "slot"
                )
                round_weights = round_weights.select(
                    "slot", "user_id", incoming_weight, "received"
                )
                weights = loop.save(
                    union_all(round_weights, weights.filter(received < round_no))
                )
        return (
            weights.join(self.imports, "slot")
            .groupBy("user_id", "label_id")
            .agg(F.sum("worth").alias("amount"))
        )
