WITH sent AS (
    SELECT src AS user_id, sum(coalesce(scoring.transfer_share * len(transactions), 0)) AS added
    FROM transfers
    JOIN wallet_users ON dst = user_id
    WHERE scoring.transfer_flag = 1
    GROUP BY src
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
    if(status = 'applied', coalesce(scoring.transfer_score, 0) + added, scoring.transfer_score) AS transfer_score,
    if(status = 'applied', added, scoring.transfer_pending) AS transfer_pending
FROM judged
