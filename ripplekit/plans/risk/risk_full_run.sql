WITH RECURSIVE abusers AS (
    SELECT DISTINCT user_id, true AS is_label FROM post_mortem WHERE depth <= 1 AND user_id IS NOT NULL
),
users AS (
    SELECT
        user_id,
        is_label,
        is_whitelist IS DISTINCT FROM 1 AS accepts,
        if(scoring.abuse_score > 0 OR scoring.avg_abuse_score > 0, NULL, scoring) AS kept
    FROM wallet_users
    FULL JOIN abusers USING (user_id)
),
channels (channel, id, accepts, is_label, score, share, pending, flag) AS (
    SELECT
        'user_transfer', user_id, accepts, is_label,
        kept.transfer_score, kept.transfer_share, kept.transfer_pending, kept.transfer_flag
    FROM users
    UNION ALL
    SELECT
        'user_device', user_id, accepts, is_label,
        kept.device_score, kept.device_share, kept.device_pending, kept.device_flag
    FROM users
    UNION ALL
    SELECT 'device', device_id, true, false, kept.abuse_score, kept.share, kept.pending, kept.flag
    FROM (SELECT device_id, if(scoring.flag = 1 OR scoring.abuse_score > 0, NULL, scoring) AS kept FROM devices)
),
routes (channel, id, to_channel, to_id, n) AS MATERIALIZED (
    SELECT 'user_transfer', dst, 'user_transfer', src, coalesce(len(transactions), 0) FROM transfers
    UNION ALL
    SELECT 'user_device', user_id, 'device', device_id, len(payments) FROM device_payments WHERE len(payments) > 0
    UNION ALL
    SELECT 'device', device_id, 'user_device', user_id, len(payments) FROM device_payments WHERE len(payments) > 0
),
-- Steps after the risk has died out change nothing, so all 20 are taken.
state AS (
    SELECT
        0 AS step, channel, id, accepts,
        1 + coalesce(n, 0) AS divisor,
        if(is_label, 1, coalesce(score, 0)) AS score,
        if(is_label, 1, coalesce(pending, 0)) AS pending,
        CASE WHEN is_label THEN 1 WHEN flag = 1 THEN coalesce(share, 0) END AS flagged_share
    FROM channels
    LEFT JOIN (SELECT channel, id, sum(n) AS n FROM routes GROUP BY ALL) USING (channel, id)
    UNION ALL (
        WITH judged AS (
            SELECT *, accepts AND max(pending) OVER (PARTITION BY channel = 'device', id) - 0.1 > 1e-12 AS active
            FROM state
            WHERE step < 20
        ),
        sent AS (
            SELECT to_channel AS channel, to_id AS id, sum(if(active, pending / divisor, flagged_share) * n) AS added
            FROM judged
            JOIN routes USING (channel, id)
            WHERE if(active, pending / divisor - 0.001 > 1e-12, flagged_share IS NOT NULL)
            GROUP BY to_channel, to_id
        )
        SELECT
            step + 1, channel, id, accepts, divisor,
            score + coalesce(if(accepts, added, NULL), 0),
            coalesce(if(accepts, added, NULL), if(active, 0, pending)),
            NULL
        FROM judged
        LEFT JOIN sent USING (channel, id)
    )
),
scores AS (
    SELECT channel, id, score FROM state WHERE step = 20
)
SELECT
    'user' AS kind,
    id,
    if(is_label, 1, coalesce(kept.abuse_score, 0)) AS abuse_score,
    max(score) FILTER (channel = 'user_transfer') AS transfer_score,
    max(score) FILTER (channel = 'user_device') AS device_score
FROM scores
JOIN users ON id = user_id
GROUP BY ALL
UNION ALL
SELECT 'device', id, score, 0, 0 FROM scores WHERE channel = 'device'
