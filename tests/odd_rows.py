"""Small edge-case tables: nulls, duplicates, dangling edges, boundary values, hot keys and graph chains.

All IDs, transactions and report notes are synthetic.
"""

import random
from datetime import datetime, timedelta
from itertools import count, pairwise
from math import inf, nan

# This time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
JULY = datetime(2025, 7, 1)

HOT_RECEIVER = "1"
HOT_SENDER = "9"
HOT_DEVICE = "0000"
CHAIN_IDS = [str(number) for number in range(500, 514)]


def make_all_tables():
    rng = random.Random(7)
    wallet = _make_wallet_tables(rng)
    feed = _make_feed_table(rng, wallet["transfers"], wallet["device_payments"])
    return {
        **wallet,
        **feed,
        **_make_report_tables(),
        **_links(rng),
        **_make_matrix_table(rng),
        **_make_example_tables(rng),
        **_make_trade_tables(rng),
    }


def entry(tx_id, amount=1.0, tx_at=JULY):
    return {"tx_id": tx_id, "amount": amount, "tx_at": tx_at}


def _make_wallet_tables(rng):
    tx_ids = count()

    def make_entries(n):
        timestamps = [
            DST_GAP_TIMESTAMP + timedelta(days=rng.choice([0, 20, 45]))
            for _ in range(n)
        ]
        return [
            entry(f"t{next(tx_ids)}", round(rng.uniform(1, 90), 2), timestamp)
            for timestamp in timestamps
        ]

    users = [
        (
            "1",
            0,
            {
                "abuse_score": 1.0,
                "avg_abuse_score": 0.3,
                "transfer_score": 4.0,
                "transfer_flag": 1,
            },
        ),
        (
            "2",
            1,
            {
                "transfer_score": 0.9,
                "transfer_pending": 0.8,
                "device_flag": 1,
                "device_share": 0.25,
            },
        ),
        ("3", None, None),
        (
            "4",
            2,
            {
                "transfer_pending": 0.1,
                "device_pending": 0.1,
                "transfer_flag": 2,
                "transfer_share": 5.0,
            },
        ),
        (
            "5",
            0,
            {
                "transfer_pending": 0.05,
                "device_pending": 0.7,
                "transfer_flag": 1,
                "transfer_share": 9.0,
            },
        ),
        (
            "6",
            None,
            {"avg_abuse_score": 0.2, "device_score": 0.6, "device_pending": 0.9},
        ),
        (
            "7",
            0,
            {
                "transfer_score": 0.5,
                "transfer_flag": 1,
                "transfer_share": 0.3,
                "device_flag": 2,
            },
        ),
        ("07", 1, {"abuse_score": 1.0, "transfer_flag": 1, "transfer_share": 0.2}),
        (
            "8",
            0,
            {
                "abuse_score": -1.0,
                "transfer_score": -0.5,
                "transfer_pending": 0.102,
                "device_pending": -0.2,
            },
        ),
        ("9", 0, {"device_flag": 1}),
        ("10", 1, None),
        *(
            (str(number), 0, {"transfer_score": rng.choice([0.0, 0.25, 0.5, 2.0])})
            for number in range(11, 41)
        ),
        *((user_id, None, None) for user_id in CHAIN_IDS),
    ]
    devices = [
        (HOT_DEVICE, {"abuse_score": 0.5, "flag": 1, "share": 0.02, "pending": 3.0}),
        ("00aa", {"pending": 0.1, "flag": 2, "share": 4.0}),
        ("00bb", {"pending": 0.9}),
        ("00cc", {"flag": 1}),
        ("00dd", None),
        ("1", {"abuse_score": 0.0, "pending": 0.4}),
        *((f"c{user_id}", None) for user_id in CHAIN_IDS),
    ]
    user_ids = [user_id for user_id, _, _ in users if user_id not in CHAIN_IDS]
    dirty_entries = [
        entry("same"),
        None,
        entry("same"),
        entry("same", 2.0),
        entry(None, None, None),
        entry("neg", -3.0),
    ]
    transfers = [
        *(
            (rng.choice(user_ids), HOT_RECEIVER, make_entries(rng.randint(1, 2)))
            for _ in range(30)
        ),
        *((HOT_SENDER, HOT_RECEIVER, dirty_entries[:1]) for _ in range(30)),
        *(
            (HOT_SENDER, rng.choice(user_ids), make_entries(rng.randint(1, 3)))
            for _ in range(30)
        ),
        *(
            (
                rng.choice(user_ids),
                rng.choice(user_ids),
                make_entries(rng.randint(1, 4)),
            )
            for _ in range(50)
        ),
        *(
            (sender, receiver, make_entries(12))
            for receiver, sender in pairwise(["999", *CHAIN_IDS])
        ),
        ("3", "7", dirty_entries),
        ("3", "7", dirty_entries),
        ("3", "3", make_entries(2)),
        ("4", "7", []),
        ("11", "7", None),
        ("10", "7", [entry("zero", 0.0), entry("zero", -0.0)]),
        ("12", "8", make_entries(101)),
        ("13", "2", make_entries(3)),
        ("404", "7", make_entries(1)),
        ("404", "404", [None]),
        ("14", " 7", make_entries(2)),
    ]
    payments = [
        *(
            (rng.choice(user_ids), HOT_DEVICE, make_entries(rng.randint(1, 3)))
            for _ in range(40)
        ),
        *(
            (HOT_SENDER, rng.choice(["00aa", "00bb", "1"]), make_entries(1))
            for _ in range(40)
        ),
        *(
            (user_id, f"c{device}", make_entries(1))
            for a, b in pairwise(CHAIN_IDS)
            for user_id, device in [(a, a), (b, a)]
        ),
        ("1", "00cc", dirty_entries),
        ("2", "00cc", make_entries(2)),
        ("2", "00CC", make_entries(1)),
        ("2", "00dd", []),
        ("5", "00dd", None),
        ("5", "00aa", make_entries(2)),
        ("404", HOT_DEVICE, make_entries(1)),
        ("404", "ffff", make_entries(1)),
    ]
    return {
        "wallet_users": users,
        "devices": devices,
        "transfers": [
            (1000 - 3 * index, *edge) for index, edge in enumerate(transfers)
        ],
        "device_payments": [
            (index - 5 if index else 2**63 - 1, *edge)
            for index, edge in enumerate(payments)
        ],
    }


def _make_feed_table(rng, transfers, payments):
    def make_row(
        tx_id, kind, user_id, target_id, amount=5.0, tx_at=JULY, delay=timedelta(0)
    ):
        return tx_id, kind, user_id, target_id, amount, tx_at, JULY + delay

    hour = timedelta(hours=1)
    feed = [
        *(
            make_row(
                f"f{i}",
                "transfer",
                str(i % 6),
                HOT_RECEIVER,
                1.5 * i,
                JULY + i * hour / 8,
            )
            for i in range(30)
        ),
        *(
            make_row(f"p{i}", "payment", str(rng.randint(1, 20)), HOT_DEVICE)
            for i in range(12)
        ),
        *[make_row("flood", "transfer", HOT_SENDER, HOT_RECEIVER)] * 40,
        *(
            make_row(edge[3][0]["tx_id"], "transfer", edge[1], edge[2])
            for edge in transfers[:3]
        ),
        *(
            make_row(edge[3][0]["tx_id"], "payment", edge[1], edge[2])
            for edge in payments[:2]
        ),
        make_row("neg", "transfer", "7", "3"),
        make_row("onto null", "transfer", "11", "7", None, None),
        make_row("onto empty", "payment", "2", "00dd"),
        make_row("on time", "transfer", "404", "7", delay=hour),
        make_row(
            "late", "transfer", "3", "2", None, delay=hour + timedelta(microseconds=1)
        ),
        make_row("months late", "transfer", "3", "3", tx_at=DST_GAP_TIMESTAMP),
        make_row("other id space", "payment", "3", "7"),
        make_row("upper case", "TRANSFER", "3", "1"),
        make_row("no kind", None, "3", "1"),
        make_row("no payer", "transfer", None, "1"),
        make_row("no target", "payment", "3", None),
    ]
    rng.shuffle(feed)
    return {"wallet_feed": feed}


def _make_report_tables():
    findings = [
        ("1", 0),
        ("1", 1),
        ("1", 3),
        ("2", -1),
        (" 7", 1),
        ("999", 0),
        ("999", 1),
        ("20", 1),
        ("25", 0),
    ]
    findings += [(None, 0), ("3", None), ("4", 2), *[("15", 1)] * 8]
    notes = [
        None,
        "",
        '  "quoted",\nsecond line\r\n\t\\ ',
        "ứng dụng   😀",
        "long " * 5000,
    ]
    timestamps = [
        None,
        DST_GAP_TIMESTAMP,
        JULY + timedelta(microseconds=1),
        datetime(2025, 2, 1, 1, 2, 3, 456789),
    ]
    snapshots = {
        datetime(2025, 1, 31, 23, 59, 59): ["1", "999", "30"],
        DST_GAP_TIMESTAMP - timedelta(days=1, microseconds=-250): [None],
        DST_GAP_TIMESTAMP
        - timedelta(days=1, microseconds=-500000): ["1", "1", None, "07", "31", "25"],
    }
    return {
        "post_mortem": [
            (f"r{i}", *finding, timestamps[i % 4], notes[i % 5])
            for i, finding in enumerate(findings)
        ],
        "label_snapshots": [
            (timestamp, user_id)
            for timestamp, user_ids in snapshots.items()
            for user_id in user_ids
        ],
    }


def _links(rng):
    core_ids = [-(2**63), -1, 0, *range(3, 60, 3), 2**63 - 1]
    priors = [None, 0.0, -2.0, nan, inf, 1.0, 2.5]
    vertex_ids = [*core_ids, 100, 101, 102, 103, 200, 300]

    def sample_timestamp():
        return rng.choice([None, DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP, JULY])

    edges = [
        *(
            (rng.choice(core_ids), 0, float(rng.randint(1, 3)), sample_timestamp())
            for _ in range(30)
        ),
        *(
            (3, rng.choice(core_ids), rng.random(), sample_timestamp())
            for _ in range(30)
        ),
        *[(3, 0, 1.0, None)] * 30,
        *(
            (
                rng.choice(core_ids),
                rng.choice(core_ids),
                rng.random(),
                sample_timestamp(),
            )
            for _ in range(30)
        ),
        *(
            (src, dst, 1.0, None)
            for src, dst in [(6, 100), (100, 101), (101, 100), (9, 200)]
        ),
        *((102, dst, 0.5, JULY) for dst in (102, 103)),
        *(
            (12, 15, weight, None)
            for weight in (None, 0.0, -0.0, -1.0, nan, inf, -inf, -1.0)
        ),
        *(
            (src, dst, 1.0, None)
            for src, dst in [(None, 0), (0, None), (None, None), (404, 0), (300, 404)]
        ),
    ]
    return {
        "link_vertices": [
            (vertex, priors[i % 7]) for i, vertex in enumerate(vertex_ids)
        ],
        "link_edges": edges,
    }


def _make_matrix_table(rng):
    def make_sparse_matrix(size):
        return [
            [rng.random() if i == j or rng.random() < 0.4 else 0.0 for j in range(size)]
            for i in range(size)
        ]

    def make_stochastic_matrix(size):
        cells = make_sparse_matrix(size)
        return [
            [cell / sum(column) for cell, column in zip(row, zip(*cells))]
            for row in cells
        ]

    matrices = [
        *map(make_stochastic_matrix, (1, 2, 3, 3, 6, 25)),
        *map(make_sparse_matrix, (1, 4, 7)),
        [[0.0] * 7] * 7,
        [[1e-200, 0.0], [3e-200, -0.0]],
        [[1.0, 0.0], [0.0, 0.0]],
        *(
            [[0.5, 0.5], row]
            for row in (
                None,
                [],
                [0.5],
                [0.5] * 3,
                [0.5, None],
                [0.5, nan],
                [0.5, inf],
                [0.5, -0.5],
            )
        ),
    ]
    rows = [
        (10 * matrix_index, row_index, cells)
        for matrix_index, matrix in enumerate(matrices)
        for row_index, cells in enumerate(matrix)
    ]
    rows += [(-1, 0, [0.5, 0.5]), (-1, 2, [0.5, 0.5]), (-2, -1, [1.0]), (-3, 1, [1.0])]
    rng.shuffle(rows)
    return {"matrix_rows": rows}


def _make_invalid_vectors(dimension):
    valid_prefix = [0.5] * (dimension - 1)
    return [
        None,
        [],
        valid_prefix,
        [*valid_prefix, 1.0, 1.0],
        *([*valid_prefix, value] for value in (None, nan, inf, -inf)),
    ]


def _make_example_tables(rng):
    def make_linear_example(cohort, day):
        features = [rng.gauss(0, 1) for _ in range(8)]
        if cohort == 2:
            features[1], features[2], features[3] = features[0], 0.0, 1.0
        y = (
            sum(i * value for i, value in enumerate(features, -3))
            + 2
            + rng.gauss(0, 0.5)
        )
        return (
            cohort,
            features,
            y,
            day if day is None else DST_GAP_TIMESTAMP + timedelta(days=day, hours=21),
        )

    def make_xnor_example():
        features = [rng.choice([-1, 1]) + rng.gauss(0, 0.1) for _ in range(4)]
        return [*features, 1.0], float(features[0] * features[1] > 0)

    cohort_specs = [
        (1, -2, 12),
        (1, 0, 60),
        (2, 1, 40),
        (3, 5, 29),
        (4, None, 30),
        (None, 1, 6),
    ]
    regression_rows = [
        make_linear_example(cohort, day)
        for cohort, day, n in cohort_specs
        for _ in range(n)
    ]
    regression_rows += [
        regression_rows[0],
        *((5, features, 1.0, JULY) for features in _make_invalid_vectors(8)),
    ]
    regression_rows += [(3, [0.5] * 8, y, DST_GAP_TIMESTAMP) for y in (None, nan, inf)]
    network_rows = [make_xnor_example() for _ in range(150)]
    network_rows += [
        *((features, 1.0) for features in _make_invalid_vectors(5)),
        *(([0.5] * 5, y) for y in (None, -1.0, 0.5, nan)),
    ]
    network_rows += [([value] * 5, None) for value in (1e308, -1e308, 900.0)]
    embedding_rows = [
        ([rng.gauss(0, 0.2) for _ in range(64)], rng.choice([0, 0, 1, 7, None]))
        for _ in range(40)
    ]
    embedding_rows += [(features, 0) for features in _make_invalid_vectors(64)]

    def assign_ids(rows):
        ids = [*rng.sample(range(-400, 400), len(rows) - 2), 2**62, 2**62 + 1]
        rng.shuffle(ids)
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    return {
        "regression_examples": assign_ids(regression_rows),
        "network_examples": assign_ids(network_rows),
        "embeddings": assign_ids(embedding_rows),
    }


def _make_trade_tables(rng):
    line_items = [
        (rng.randint(1, 32), rng.choice([1, 1, 2, 3, 4, 5, 6, 404, None]))
        for _ in range(120)
    ]
    return {
        "nation": [(key, f"nation {key}") for key in range(5)],
        "customer": [(1, 0), (2, 0), (3, 1), (4, 2), (5, None), (6, 404)],
        "supplier": [(1, 0), (2, 1), (3, 3), (4, 2), (5, None), (6, 404)],
        "orders": [
            (1, 1),
            *(
                (key, rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 404, None]))
                for key in range(2, 31)
            ),
        ],
        "lineitem": [*line_items, *[(1, 2)] * 60],
    }
