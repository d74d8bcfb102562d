WITH paid AS (
    SELECT device_id, sum(len(payments)) AS n_payments FROM device_payments GROUP BY device_id
),
divided AS (
    SELECT
        device_id,
        scoring,
        coalesce(scoring.pending > 0.1, false) AS active,
        scoring.pending / (1 + coalesce(n_payments, 0)) AS per_payment
    FROM devices
    LEFT JOIN paid USING (device_id)
)
SELECT
    device_id,
    active,
    scoring.abuse_score AS abuse_score,
    if(active, per_payment, scoring.share) AS share,
    if(active, 0, scoring.pending) AS pending,
    if(active, (per_payment - 0.001 > 1e-12)::INT, scoring.flag) AS flag
FROM divided
