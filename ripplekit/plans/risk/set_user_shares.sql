WITH inbound AS (
    SELECT dst AS user_id, sum(len(transactions)) AS n_transactions FROM transfers GROUP BY dst
),
paid AS (
    SELECT user_id, sum(len(payments)) AS n_payments FROM device_payments GROUP BY user_id
),
divided AS (
    SELECT
        user_id,
        scoring,
        is_whitelist IS DISTINCT FROM 1
            AND coalesce(scoring.transfer_pending > 0.1 OR scoring.device_pending > 0.1, false) AS active,
        coalesce(scoring.transfer_pending, 0) / (1 + coalesce(n_transactions, 0)) AS per_transaction,
        coalesce(scoring.device_pending, 0) / (1 + coalesce(n_payments, 0)) AS per_payment
    FROM wallet_users
    LEFT JOIN inbound USING (user_id)
    LEFT JOIN paid USING (user_id)
)
SELECT
    user_id,
    active,
    if(active, per_transaction, scoring.transfer_share) AS transfer_share,
    if(active, 0, scoring.transfer_pending) AS transfer_pending,
    if(active, (per_transaction - 0.001 > 1e-12)::INT, scoring.transfer_flag) AS transfer_flag,
    if(active, per_payment, scoring.device_share) AS device_share,
    if(active, 0, scoring.device_pending) AS device_pending,
    if(active, (per_payment - 0.001 > 1e-12)::INT, scoring.device_flag) AS device_flag
FROM divided
