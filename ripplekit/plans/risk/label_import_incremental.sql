WITH new_labels AS (
    SELECT user_id FROM post_mortem WHERE depth <= 1 AND user_id IS NOT NULL
    EXCEPT
    SELECT user_id FROM label_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM label_snapshots)
)
SELECT
    new_labels.user_id,
    if(known.user_id IS NULL, 'inserted', 'updated') AS action,
    is_whitelist,
    1::DOUBLE AS abuse_score,
    scoring.avg_abuse_score AS avg_abuse_score,
    1::DOUBLE AS transfer_score,
    1::DOUBLE AS transfer_share,
    1::DOUBLE AS transfer_pending,
    1 AS transfer_flag,
    1::DOUBLE AS device_score,
    1::DOUBLE AS device_share,
    1::DOUBLE AS device_pending,
    1 AS device_flag
FROM new_labels
LEFT JOIN wallet_users AS known ON known.user_id = new_labels.user_id
