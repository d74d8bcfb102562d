WITH used AS (
    SELECT
        device_id,
        sum(len(payments)) AS n_paid,
        count(DISTINCT user_id) AS payers,
        count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM post_mortem WHERE depth <= 1)) AS abusers
    FROM device_payments
    WHERE len(payments) > 0
    GROUP BY device_id
)
SELECT
    device_id,
    coalesce(n_paid, 0)::BIGINT AS n_payments,
    coalesce(payers, 0) AS n_users,
    coalesce(abusers, 0) AS n_labels,
    abusers / payers AS label_share
FROM devices
LEFT JOIN used USING (device_id)
