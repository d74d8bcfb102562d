"""Edge-by-edge reference implementations of risk propagation and traversal on the wallet graph."""

from collections import Counter, defaultdict
from dataclasses import dataclass, field


def labels(tables):
    reports = tables["post_mortem"]
    return {
        row["user_id"]
        for row in reports
        if row["depth"] is not None and row["depth"] <= 1
    } - {None}


def saved_labels(tables):
    latest_ts = max(
        (row["snapshot_ts"] for row in tables["label_snapshots"]), default=None
    )
    return {
        row["user_id"]
        for row in tables["label_snapshots"]
        if row["snapshot_ts"] == latest_ts
    } - {None}


def transfers(tables):
    return [
        (row["src"], row["dst"], len(row["transactions"] or ()))
        for row in tables["transfers"]
    ]


def payments(tables):
    non_empty = (row for row in tables["device_payments"] if row["payments"])
    return [
        (row["user_id"], row["device_id"], len(row["payments"])) for row in non_empty
    ]


def scoring(row):
    """Return a row's scoring fields, defaulting null or missing values to 0."""
    return Counter(
        {
            name: value
            for name, value in (row["scoring"] or {}).items()
            if value is not None
        }
    )


@dataclass
class Channel:
    """Risk state for one channel. The ``*_from`` fields break down score, share and pending risk by origin label."""

    score: float
    share: float
    pending: float
    flag: bool
    score_from: Counter = field(default_factory=Counter)
    share_from: Counter = field(default_factory=Counter)
    pending_from: Counter = field(default_factory=Counter)


class Wallet:
    """In-memory risk model. ``channels`` is keyed by ("transfer", user), ("paying", user) and ("device", device)."""

    def __init__(
        self,
        tables,
        imported,
        *,
        reset=False,
        blank=False,
        whitelist=True,
        trace_origins=False,
    ):
        self.abuse = {}
        self.channels = {}
        self.rounds = []
        self.sent_over_transfers = set()
        self.whitelisted = {
            row["user_id"]
            for row in tables["wallet_users"]
            if row["is_whitelist"] == 1 and whitelist
        }
        for row in tables["wallet_users"]:
            values = scoring(row)
            if blank or (
                reset and (values["abuse_score"] > 0 or values["avg_abuse_score"] > 0)
            ):
                values.clear()
            self.abuse[row["user_id"]] = float(values["abuse_score"])
            for kind, prefix in (("transfer", "transfer"), ("paying", "device")):
                score, share, pending = (
                    float(values[f"{prefix}_{name}"])
                    for name in ("score", "share", "pending")
                )
                self.channels[kind, row["user_id"]] = Channel(
                    score, share, pending, values[f"{prefix}_flag"] == 1
                )
        for row in tables["devices"]:
            values = scoring(row)
            if blank or (reset and (values["abuse_score"] > 0 or values["flag"] == 1)):
                values.clear()
            score, share, pending = (
                float(values[name]) for name in ("abuse_score", "share", "pending")
            )
            self.channels["device", row["device_id"]] = Channel(
                score, share, pending, values["flag"] == 1
            )
        self.import_labels(imported, trace_origins)

        self.outlets = defaultdict(list)
        for sender, receiver, weight in transfers(tables):
            self.outlets["transfer", receiver].append((("transfer", sender), weight))
        for user, device, weight in payments(tables):
            self.outlets["paying", user].append((("device", device), weight))
            self.outlets["device", device].append((("paying", user), weight))

    def import_labels(self, imported, trace_origins=False):
        """Label the given users as abusers and clear the round history to start a new run."""
        self.rounds = []
        for user in imported:
            self.abuse[user] = 1.0
            for kind in ("transfer", "paying"):
                origins = (
                    Counter({user: 1.0} if trace_origins else {}) for _ in range(3)
                )
                self.channels[kind, user] = Channel(1.0, 1.0, 1.0, True, *origins)
        return self

    def run(self, pending_threshold=0.1, share_threshold=0.001, max_rounds=20):
        while len(self.rounds) < max_rounds and not (
            self.rounds and self.rounds[-1][-1]
        ):
            active_keys = self._active(pending_threshold)
            for key in active_keys:
                channel, divisor = self.channels[key], 1 + sum(
                    weight for _, weight in self.outlets[key]
                )
                channel.share, channel.pending = channel.pending / divisor, 0.0
                channel.share_from = Counter(
                    {
                        label: risk / divisor
                        for label, risk in channel.pending_from.items()
                    }
                )
                channel.pending_from, channel.flag = (
                    Counter(),
                    channel.share - share_threshold > 1e-12,
                )
            totals, origins = self._send()
            accepted_keys = [
                key for key in totals if key in self.channels and self._accepts(key)
            ]
            for key in accepted_keys:
                channel = self.channels[key]
                channel.score += totals[key]
                channel.score_from.update(origins[key])
                channel.pending, channel.pending_from = totals[key], origins[key]
            self.sent_over_transfers |= {
                user
                for kind, user in totals
                if kind == "transfer" and user in self.abuse
            }
            n_active = Counter(kind for kind, _ in active_keys)
            n_reached = Counter(kind for kind, _ in totals)
            counts = (
                n_active["transfer"],
                n_active["device"],
                n_reached["transfer"],
                n_reached["paying"],
                n_reached["device"],
            )
            added_risk = float(sum(totals[key] for key in accepted_keys))
            self.rounds.append(
                (
                    len(self.rounds) + 1,
                    *counts,
                    added_risk,
                    not self._active(pending_threshold),
                )
            )
        return self

    def user_scores(self, user):
        return (
            self.abuse[user],
            self.channels["transfer", user].score,
            self.channels["paying", user].score,
        )

    def risks(self):
        return {user: sum(self.user_scores(user)[1:]) for user in self.abuse}

    def device_scores(self):
        return {
            device: channel.score
            for (kind, device), channel in self.channels.items()
            if kind == "device"
        }

    def all_scores(self):
        user_rows = [("user", user, *self.user_scores(user)) for user in self.abuse]
        return user_rows + [
            ("device", device, score, 0.0, 0.0)
            for device, score in self.device_scores().items()
        ]

    def origins(self, user):
        return (
            self.channels["transfer", user].score_from
            + self.channels["paying", user].score_from
        )

    def _accepts(self, key):
        return key[0] == "device" or key[1] not in self.whitelisted

    def _active(self, threshold):
        pending_keys = [
            key
            for key, channel in self.channels.items()
            if channel.pending - threshold > 1e-12
        ]
        linked_kinds = {
            "device": ["device"],
            "transfer": ["transfer", "paying"],
            "paying": ["transfer", "paying"],
        }
        return {
            (kind, key[1])
            for key in pending_keys
            if self._accepts(key)
            for kind in linked_kinds[key[0]]
        }

    def _send(self):
        totals = defaultdict(float)
        origins = defaultdict(Counter)
        for key, channel in self.channels.items():
            for recipient, weight in self.outlets[key] if channel.flag else ():
                totals[recipient] += channel.share * weight
                origins[recipient].update(
                    {label: risk * weight for label, risk in channel.share_from.items()}
                )
            channel.flag = False
        return totals, origins


def full_run(tables, *, whitelist=True, trace_origins=False, **rules):
    return Wallet(
        tables,
        labels(tables),
        reset=True,
        whitelist=whitelist,
        trace_origins=trace_origins,
    ).run(**rules)


def daily_run(tables, **rules):
    return Wallet(tables, labels(tables) - saved_labels(tables)).run(**rules)


def successors(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def breadth_first(sources, adjacency):
    """Run multi-source BFS from {source vertex: name} and return {vertex: (hops, smallest nearest source name)}."""
    visited, frontier, hops = {}, dict(sources), 0
    while frontier:
        visited |= {vertex: (hops, name) for vertex, name in frontier.items()}
        candidates = sorted(
            (name, target)
            for vertex, name in frontier.items()
            for target in adjacency[vertex]
        )
        frontier, hops = {
            target: name
            for name, target in reversed(candidates)
            if target not in visited
        }, hops + 1
    return visited
