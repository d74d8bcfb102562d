WITH channels AS (
    SELECT
        'user_transfer' AS channel, user_id AS id, is_whitelist IS DISTINCT FROM 1 AS accepts,
        scoring.transfer_score AS score, scoring.transfer_share AS share,
        scoring.transfer_pending AS pending, scoring.transfer_flag AS flag
    FROM wallet_users
    UNION ALL
    SELECT
        'user_device', user_id, is_whitelist IS DISTINCT FROM 1,
        scoring.device_score, scoring.device_share, scoring.device_pending, scoring.device_flag
    FROM wallet_users
    UNION ALL
    SELECT 'device', device_id, true, scoring.abuse_score, scoring.share, scoring.pending, scoring.flag FROM devices
),
routes (channel, id, to_channel, to_id, n) AS (
    SELECT 'user_transfer', dst, 'user_transfer', src, coalesce(len(transactions), 0) FROM transfers
    UNION ALL
    SELECT 'user_device', user_id, 'device', device_id, len(payments) FROM device_payments WHERE len(payments) > 0
    UNION ALL
    SELECT 'device', device_id, 'user_device', user_id, len(payments) FROM device_payments WHERE len(payments) > 0
),
divided AS (
    SELECT
        *,
        accepts AND max(pending) OVER (PARTITION BY channel = 'device', id) - 0.1 > 1e-12 AS active,
        coalesce(pending, 0) / (1 + coalesce(n, 0)) AS new_share
    FROM channels
    LEFT JOIN (SELECT channel, id, sum(n) AS n FROM routes GROUP BY ALL) USING (channel, id)
),
shared AS (
    SELECT
        channel, id, accepts, score,
        coalesce(if(active, new_share, share), 0) AS share,
        if(active, 0, pending) AS pending,
        if(active, new_share - 0.001 > 1e-12, flag = 1) AS sends
    FROM divided
),
sent AS (
    SELECT to_channel AS channel, to_id AS id, sum(share * n) AS added
    FROM shared
    JOIN routes USING (channel, id)
    WHERE sends
    GROUP BY to_channel, to_id
)
SELECT
    channel,
    id,
    coalesce(score, 0) + coalesce(if(accepts, added, NULL), 0) AS score,
    share,
    coalesce(if(accepts, added, NULL), pending, 0) AS pending
FROM shared
LEFT JOIN sent USING (channel, id)
