WITH taken AS (
    SELECT DISTINCT *
    FROM wallet_feed
    WHERE kind IN ('transfer', 'payment') AND user_id IS NOT NULL AND target_id IS NOT NULL
),
targets (kind, target_id, target_score) AS (
    SELECT 'transfer', user_id, scoring.transfer_score FROM wallet_users WHERE is_whitelist IS DISTINCT FROM 1
    UNION ALL
    SELECT 'payment', device_id, scoring.abuse_score FROM devices
)
SELECT tx_id, kind, user_id, target_id, amount, tx_at, target_score
FROM taken
JOIN targets USING (kind, target_id)
WHERE target_score >= 0.5 AND user_id NOT IN (SELECT user_id FROM wallet_users WHERE is_whitelist = 1)
