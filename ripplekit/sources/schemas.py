"""Explicit schemas for the input tables. Nothing is inferred, so schema drift cannot change a column's type."""

from __future__ import annotations

USER_SCORING_FIELDS = {
    "abuse_score": "DOUBLE",
    "avg_abuse_score": "DOUBLE",
    "transfer_score": "DOUBLE",
    "transfer_share": "DOUBLE",
    "transfer_pending": "DOUBLE",
    "transfer_flag": "INT",
    "device_score": "DOUBLE",
    "device_share": "DOUBLE",
    "device_pending": "DOUBLE",
    "device_flag": "INT",
}
DEVICE_SCORING_FIELDS = {
    "abuse_score": "DOUBLE",
    "share": "DOUBLE",
    "pending": "DOUBLE",
    "flag": "INT",
}

ENTRY_LIST_TYPE = "ARRAY<STRUCT<tx_id: STRING, amount: DOUBLE, tx_at: TIMESTAMP_NTZ>>"


def _struct_ddl(fields: dict[str, str]) -> str:
    return (
        "STRUCT<"
        + ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
        + ">"
    )


SCHEMAS = {
    "wallet_users": f"user_id STRING, is_whitelist INT, scoring {_struct_ddl(USER_SCORING_FIELDS)}",
    "devices": f"device_id STRING, scoring {_struct_ddl(DEVICE_SCORING_FIELDS)}",
    "transfers": f"edge_id BIGINT, src STRING, dst STRING, transactions {ENTRY_LIST_TYPE}",
    "device_payments": f"edge_id BIGINT, user_id STRING, device_id STRING, payments {ENTRY_LIST_TYPE}",
    "wallet_feed": (
        "tx_id STRING, kind STRING, user_id STRING, target_id STRING, amount DOUBLE,"
        " tx_at TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ"
    ),
    "post_mortem": "report_id STRING, user_id STRING, depth INT, reported_at TIMESTAMP_NTZ, notes STRING",
    "label_snapshots": "snapshot_ts TIMESTAMP_NTZ, user_id STRING",
    "link_vertices": "vertex_id BIGINT, prior_weight DOUBLE",
    "link_edges": "src BIGINT, dst BIGINT, weight DOUBLE, added_at TIMESTAMP_NTZ",
    "matrix_rows": "matrix_id BIGINT, row_index INT, cells ARRAY<DOUBLE>",
    "regression_examples": (
        "example_id BIGINT, cohort_id BIGINT, features ARRAY<DOUBLE>, y DOUBLE, observed_at TIMESTAMP_NTZ"
    ),
    "network_examples": "example_id BIGINT, features ARRAY<DOUBLE>, y DOUBLE",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "nation": "n_nationkey INT, n_name STRING",
    "customer": "c_custkey BIGINT, c_nationkey INT",
    "supplier": "s_suppkey BIGINT, s_nationkey INT",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT",
    "lineitem": "l_orderkey BIGINT, l_suppkey BIGINT",
}
