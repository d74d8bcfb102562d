WITH abusers AS (
    SELECT DISTINCT user_id, true AS is_label FROM post_mortem WHERE depth <= 1 AND user_id IS NOT NULL
),
users AS (
    SELECT *, true AS existed FROM wallet_users
)
SELECT
    user_id,
    CASE WHEN is_label IS NULL THEN 'unchanged' WHEN existed THEN 'updated' ELSE 'inserted' END AS action,
    is_whitelist,
    if(is_label, 1, scoring.abuse_score) AS abuse_score,
    scoring.avg_abuse_score AS avg_abuse_score,
    if(is_label, 1, scoring.transfer_score) AS transfer_score,
    if(is_label, 1, scoring.transfer_share) AS transfer_share,
    if(is_label, 1, scoring.transfer_pending) AS transfer_pending,
    if(is_label, 1, scoring.transfer_flag) AS transfer_flag,
    if(is_label, 1, scoring.device_score) AS device_score,
    if(is_label, 1, scoring.device_share) AS device_share,
    if(is_label, 1, scoring.device_pending) AS device_pending,
    if(is_label, 1, scoring.device_flag) AS device_flag
FROM users
FULL JOIN abusers USING (user_id)
