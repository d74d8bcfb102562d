WITH judged AS (
    SELECT *, coalesce(scoring.flag = 1 OR scoring.abuse_score > 0, false) AS was_reset FROM devices
)
SELECT
    device_id,
    was_reset,
    if(was_reset, 0, scoring.abuse_score) AS abuse_score,
    if(was_reset, 0, scoring.share) AS share,
    if(was_reset, 0, scoring.pending) AS pending,
    if(was_reset, 0, scoring.flag) AS flag
FROM judged
