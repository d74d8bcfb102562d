WITH judged AS (
    SELECT *, coalesce(scoring.abuse_score > 0 OR scoring.avg_abuse_score > 0, false) AS was_reset
    FROM wallet_users
)
SELECT
    user_id,
    was_reset,
    is_whitelist,
    if(was_reset, 0, scoring.abuse_score) AS abuse_score,
    if(was_reset, 0, scoring.avg_abuse_score) AS avg_abuse_score,
    if(was_reset, 0, scoring.transfer_score) AS transfer_score,
    if(was_reset, 0, scoring.transfer_share) AS transfer_share,
    if(was_reset, 0, scoring.transfer_pending) AS transfer_pending,
    if(was_reset, 0, scoring.transfer_flag) AS transfer_flag,
    if(was_reset, 0, scoring.device_score) AS device_score,
    if(was_reset, 0, scoring.device_share) AS device_share,
    if(was_reset, 0, scoring.device_pending) AS device_pending,
    if(was_reset, 0, scoring.device_flag) AS device_flag
FROM judged
