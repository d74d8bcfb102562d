WITH sent AS (
    SELECT device_id, sum(coalesce(scoring.device_share, 0) * len(payments)) AS added
    FROM device_payments
    JOIN wallet_users USING (user_id)
    WHERE scoring.device_flag = 1 AND len(payments) > 0
    GROUP BY device_id
)
SELECT
    sent.device_id,
    if(known.device_id IS NULL, 'unknown', 'applied') AS status,
    added,
    if(known.device_id IS NULL, NULL, coalesce(scoring.abuse_score, 0) + added) AS abuse_score,
    if(known.device_id IS NULL, NULL, added) AS pending
FROM sent
LEFT JOIN devices AS known ON known.device_id = sent.device_id
