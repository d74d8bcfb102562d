WITH abusers AS (
    SELECT DISTINCT user_id FROM post_mortem WHERE depth <= 1 AND user_id IS NOT NULL
),
users AS (
    SELECT
        *,
        user_id IN (SELECT user_id FROM abusers) AS is_label,
        coalesce(scoring.abuse_score, 0) > 0 AS is_marked
    FROM wallet_users
)
SELECT user_id, 'survives_reset' AS finding
FROM users
WHERE (scoring.transfer_score > 0 OR scoring.device_score > 0)
    AND NOT is_marked
    AND coalesce(scoring.avg_abuse_score, 0) <= 0
UNION ALL
SELECT user_id, 'flag_left' FROM users WHERE scoring.transfer_flag = 1 OR scoring.device_flag = 1
UNION ALL
SELECT user_id, 'pending_left'
FROM users
WHERE is_whitelist IS DISTINCT FROM 1 AND (scoring.transfer_pending > 0.1 OR scoring.device_pending > 0.1)
UNION ALL
SELECT user_id, 'whitelisted_label' FROM users WHERE is_label AND is_whitelist = 1
UNION ALL
SELECT user_id, 'marked_without_label' FROM users WHERE is_marked AND NOT is_label
UNION ALL
SELECT user_id, 'label_not_marked' FROM users WHERE is_label AND NOT is_marked
UNION ALL
SELECT user_id, 'label_unknown' FROM abusers ANTI JOIN wallet_users USING (user_id)
