WITH RECURSIVE paid AS (
    SELECT user_id, device_id, len(payments) AS weight
    FROM device_payments
    SEMI JOIN wallet_users USING (user_id)
    SEMI JOIN devices USING (device_id)
    WHERE len(payments) > 0
),
moves (kind, id, to_kind, to_id, weight) AS MATERIALIZED (
    SELECT 'user', user_id, 'device', device_id, weight FROM paid
    UNION ALL
    SELECT 'device', device_id, 'user', user_id, weight FROM paid
),
scores AS (
    SELECT 0 AS half_step, 'user' AS kind, user_id AS id, 1::DOUBLE AS score FROM wallet_users
    UNION ALL
    SELECT half_step + 1, to_kind, to_id, sum(weight * score) / sum(sum(weight * score)) OVER ()
    FROM scores
    JOIN moves USING (kind, id)
    WHERE half_step < 100
    GROUP BY half_step, to_kind, to_id
)
SELECT kind, id, coalesce(score, 0) AS score
FROM (SELECT 'user' AS kind, user_id AS id FROM wallet_users UNION ALL SELECT 'device', device_id FROM devices)
LEFT JOIN (SELECT * FROM scores WHERE half_step >= 99 AND score >= 1e-30) USING (kind, id)
