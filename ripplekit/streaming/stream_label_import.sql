WITH saved AS (
    SELECT user_id FROM label_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM label_snapshots)
)
SELECT
    user_id,
    if(user_id IN (SELECT user_id FROM wallet_users), 'updated', 'inserted') AS action,
    count(*) AS n_reports,
    min(depth) AS min_depth,
    min(reported_at) AS first_reported_at
FROM post_mortem
ANTI JOIN saved USING (user_id)
WHERE depth <= 1 AND user_id IS NOT NULL
GROUP BY user_id
