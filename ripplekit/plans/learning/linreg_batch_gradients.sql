WITH scored AS (
    SELECT
        *,
        if(
            len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8,
            1.5 * features[1] - 2 * features[2] + 0.5 * features[3] + 0.25 * features[4]
                + features[5] - 0.5 * features[6] - features[7] + 3 * features[8] + 0.75,
            NULL
        ) AS prediction
    FROM regression_examples
),
judged AS (
    SELECT *, if(isfinite(y), prediction - y, NULL) AS miss FROM scored
),
batched AS (
    SELECT *, (row_number() OVER (ORDER BY example_id) - 1) // 10 AS batch_id FROM judged WHERE miss IS NOT NULL
),
sums AS (
    SELECT
        batch_id,
        min(example_id) AS first_example_id,
        count(*) AS n_examples,
        sum(miss * miss / 2) AS loss_sum,
        sum(miss * features[1]) AS g0,
        sum(miss * features[2]) AS g1,
        sum(miss * features[3]) AS g2,
        sum(miss * features[4]) AS g3,
        sum(miss * features[5]) AS g4,
        sum(miss * features[6]) AS g5,
        sum(miss * features[7]) AS g6,
        sum(miss * features[8]) AS g7,
        sum(miss) AS g_bias
    FROM batched
    GROUP BY batch_id
)
SELECT
    batch_id,
    first_example_id,
    n_examples,
    if(abs(COLUMNS('^(loss_sum|g.+)$')) < 1e-12, 0, COLUMNS('^(loss_sum|g.+)$')) AS "\1"
FROM sums
