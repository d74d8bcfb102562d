WITH reported AS (
    SELECT user_id, count(*) AS n, min(depth) AS min_depth
    FROM post_mortem
    WHERE depth <= 1 AND user_id IS NOT NULL
    GROUP BY user_id
),
saved AS (
    SELECT DISTINCT user_id, true AS is_saved
    FROM label_snapshots
    WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM label_snapshots) AND user_id IS NOT NULL
),
either AS (
    SELECT * FROM reported FULL JOIN saved USING (user_id)
)
SELECT
    user_id,
    CASE WHEN n IS NULL THEN 'withdrawn' WHEN is_saved THEN 'kept' ELSE 'new' END AS status,
    coalesce(n, 0) AS n_reports,
    min_depth,
    coalesce(scoring.abuse_score > 0, false) AS is_marked
FROM either
LEFT JOIN wallet_users USING (user_id)
