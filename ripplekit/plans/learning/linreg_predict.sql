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
)
SELECT
    example_id,
    if(abs(prediction) < 1e-12, 0, prediction) AS prediction,
    if(miss * miss / 2 < 1e-12, 0, miss * miss / 2) AS loss
FROM judged
