WITH hidden AS (
    SELECT
        *,
        [
            1 / (1 + exp(-list_sum([features[i + 1] * (0.1e0 * (i + 1) + 0.05e0 * j) FOR i IN range(5)])))
            FOR j IN range(4)
        ] AS h,
        [0.2, -0.1, 0.3, -0.4]::DOUBLE[] AS w2
    FROM network_examples
    WHERE len(features) = 5 AND len(list_filter(features, lambda x: isfinite(x))) = 5
),
scored AS (
    SELECT *, 1 / (1 + exp(-list_dot_product(h, w2))) AS output FROM hidden
)
SELECT example_id, h[1] AS h0, h[2] AS h1, h[3] AS h2, h[4] AS h3, output
FROM network_examples
LEFT JOIN scored USING (example_id)
