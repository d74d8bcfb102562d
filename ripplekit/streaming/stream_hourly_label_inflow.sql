WITH taken AS (
    SELECT DISTINCT *, target_id IN (SELECT user_id FROM post_mortem WHERE depth <= 1) AS to_label
    FROM wallet_feed
    WHERE kind = 'transfer' AND user_id IS NOT NULL AND target_id IS NOT NULL AND tx_at IS NOT NULL
)
SELECT
    date_trunc('hour', tx_at) AS hour_start,
    count(*) AS n_transfers,
    count(*) FILTER (logged_at > tx_at + INTERVAL 1 HOUR) AS n_late,
    count(*) FILTER (to_label) AS n_to_labels,
    count(DISTINCT user_id) FILTER (to_label) AS n_senders,
    coalesce(sum(amount) FILTER (to_label), 0) AS amount_to_labels
FROM taken
GROUP BY hour_start
