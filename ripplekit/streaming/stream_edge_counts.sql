WITH taken AS (
    SELECT DISTINCT *
    FROM wallet_feed
    WHERE kind IN ('transfer', 'payment') AND user_id IS NOT NULL AND target_id IS NOT NULL
)
SELECT
    kind, user_id, target_id,
    count(*) AS n_transactions, sum(amount) AS total_amount, min(tx_at) AS first_at, max(tx_at) AS last_at
FROM taken
GROUP BY kind, user_id, target_id
