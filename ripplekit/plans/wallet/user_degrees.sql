WITH inbound AS (
    SELECT dst AS user_id, sum(len(transactions)) AS n_in, count(DISTINCT src) AS senders
    FROM transfers
    WHERE len(transactions) > 0
    GROUP BY dst
),
outbound AS (
    SELECT src AS user_id, sum(len(transactions)) AS n_out FROM transfers GROUP BY src
),
paid AS (
    SELECT user_id, sum(len(payments)) AS n_paid, count(DISTINCT device_id) AS used
    FROM device_payments
    WHERE len(payments) > 0
    GROUP BY user_id
)
SELECT
    user_id,
    coalesce(n_in, 0)::BIGINT AS in_transactions,
    coalesce(n_out, 0)::BIGINT AS out_transactions,
    coalesce(n_paid, 0)::BIGINT AS n_payments,
    coalesce(senders, 0) AS n_senders,
    coalesce(used, 0) AS n_devices
FROM wallet_users
LEFT JOIN inbound USING (user_id)
LEFT JOIN outbound USING (user_id)
LEFT JOIN paid USING (user_id)
