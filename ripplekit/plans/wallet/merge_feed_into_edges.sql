WITH edges (kind, user_id, target_id, entries) AS (
    SELECT 'transfer', src, dst, transactions FROM transfers
    UNION ALL
    SELECT 'payment', user_id, device_id, payments FROM device_payments
),
held AS (
    SELECT DISTINCT kind, user_id, target_id, entry.tx_id AS tx_id, true AS is_held
    FROM (SELECT kind, user_id, target_id, unnest(entries) AS entry FROM edges)
),
arrived AS (
    SELECT kind, user_id, target_id, count(*) - count(is_held) AS n_added, count(is_held) AS n_skipped
    FROM (SELECT DISTINCT kind, user_id, target_id, tx_id FROM wallet_feed)
    LEFT JOIN held USING (kind, user_id, target_id, tx_id)
    WHERE kind IN ('transfer', 'payment') AND user_id IS NOT NULL AND target_id IS NOT NULL
    GROUP BY kind, user_id, target_id
),
existing AS (
    SELECT kind, user_id, target_id, sum(coalesce(len(entries), 0)) AS n_before FROM edges GROUP BY ALL
)
SELECT
    kind,
    user_id,
    target_id,
    CASE WHEN n_before IS NULL THEN 'inserted' WHEN n_added > 0 THEN 'extended' ELSE 'unchanged' END AS action,
    n_added,
    n_skipped,
    (coalesce(n_before, 0) + n_added)::BIGINT AS n_total
FROM arrived
LEFT JOIN existing USING (kind, user_id, target_id)
