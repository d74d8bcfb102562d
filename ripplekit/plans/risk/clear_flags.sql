WITH flags AS (
    SELECT 'user' AS kind, user_id AS id, scoring.transfer_flag AS on_transfers, scoring.device_flag AS on_payments
    FROM wallet_users
    UNION ALL
    SELECT 'device', device_id, NULL, scoring.flag FROM devices
),
judged AS (
    SELECT *, coalesce(on_transfers = 1 OR on_payments = 1, false) AS cleared FROM flags
)
SELECT
    kind,
    id,
    cleared,
    if(cleared AND kind = 'user', 0, on_transfers) AS transfer_flag,
    if(cleared, 0, on_payments) AS device_flag
FROM judged
