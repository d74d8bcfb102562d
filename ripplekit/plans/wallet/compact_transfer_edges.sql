WITH pairs AS (
    SELECT src, dst, min(edge_id) AS edge_id, count(*) AS n_edges, sum(coalesce(len(transactions), 0)) AS n_listed
    FROM transfers
    GROUP BY src, dst
),
kept AS (
    SELECT
        src, dst, count(*) AS n_kept,
        sum(entry.amount) AS total_amount, min(entry.tx_at) AS first_at, max(entry.tx_at) AS last_at
    FROM (SELECT DISTINCT src, dst, unnest(transactions) AS entry FROM transfers)
    WHERE entry IS NOT NULL
    GROUP BY src, dst
)
SELECT
    src, dst, edge_id, n_edges, n_listed::BIGINT AS n_before, coalesce(n_kept, 0) AS n_after,
    total_amount, first_at, last_at
FROM pairs
LEFT JOIN kept USING (src, dst)
