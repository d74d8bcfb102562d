WITH listed AS (
    SELECT snapshot_ts, user_id FROM label_snapshots
    UNION ALL
    SELECT (SELECT max(snapshot_ts) FROM label_snapshots) + INTERVAL 1 DAY, user_id FROM post_mortem WHERE depth <= 1
),
sizes AS (
    SELECT
        snapshot_ts,
        count(*) AS n_rows,
        count(DISTINCT user_id) AS n_users,
        lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts
    FROM listed
    GROUP BY snapshot_ts
),
kept AS (
    SELECT snapshot_ts, count(user_id) AS n_kept
    FROM (
        SELECT snapshot_ts, user_id FROM listed
        INTERSECT
        SELECT sizes.snapshot_ts, user_id FROM sizes JOIN listed ON listed.snapshot_ts = previous_ts
    )
    GROUP BY snapshot_ts
)
SELECT
    snapshot_ts,
    strftime(snapshot_ts, '%Y%m%d_%H%M%S') AS snapshot_name,
    n_rows,
    n_users,
    n_users - coalesce(n_kept, 0) AS n_added,
    lag(n_users, 1, 0) OVER (ORDER BY snapshot_ts) - coalesce(n_kept, 0) AS n_dropped
FROM sizes
LEFT JOIN kept USING (snapshot_ts)
