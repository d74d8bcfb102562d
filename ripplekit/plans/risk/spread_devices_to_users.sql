WITH sent AS (
    SELECT user_id, sum(coalesce(scoring.share, 0) * len(payments)) AS added
    FROM device_payments
    JOIN devices USING (device_id)
    WHERE scoring.flag = 1 AND len(payments) > 0
    GROUP BY user_id
),
judged AS (
    SELECT
        sent.*,
        scoring,
        CASE WHEN known.user_id IS NULL THEN 'unknown' WHEN is_whitelist = 1 THEN 'whitelisted' ELSE 'applied' END
            AS status
    FROM sent
    LEFT JOIN wallet_users AS known ON known.user_id = sent.user_id
)
SELECT
    user_id,
    status,
    added,
    if(status = 'applied', coalesce(scoring.device_score, 0) + added, scoring.device_score) AS device_score,
    if(status = 'applied', added, scoring.device_pending) AS device_pending
FROM judged
