WITH RECURSIVE links AS (
    SELECT date_trunc('month', entry.tx_at)::DATE AS month_start, src, dst, count(*) AS weight
    FROM (SELECT src, dst, unnest(transactions) AS entry FROM transfers)
    WHERE entry.tx_at IS NOT NULL
    GROUP BY ALL
),
moves (month_start, role, user_id, to_role, to_user, weight) AS MATERIALIZED (
    SELECT month_start, 'hub', src, 'authority', dst, weight FROM links
    UNION ALL
    SELECT month_start, 'authority', dst, 'hub', src, weight FROM links
),
scores AS (
    SELECT DISTINCT 0 AS half_step, month_start, 'hub' AS role, src AS user_id, 1::DOUBLE AS score FROM links
    UNION ALL
    SELECT
        half_step + 1, month_start, to_role, to_user,
        sum(weight * score) / sum(sum(weight * score)) OVER (PARTITION BY month_start)
    FROM scores
    JOIN moves USING (month_start, role, user_id)
    WHERE half_step < 100
    GROUP BY half_step, month_start, to_role, to_user
)
SELECT
    month_start,
    role,
    (row_number() OVER (PARTITION BY month_start, role ORDER BY round(score, 12) DESC, user_id))::INT AS place,
    user_id,
    score
FROM scores
WHERE half_step >= 99 AND round(score, 12) > 0
QUALIFY place <= 20
