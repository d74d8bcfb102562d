WITH RECURSIVE bought AS (
    SELECT o_custkey, l_suppkey, count(*) AS weight
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_suppkey IS NOT NULL
    GROUP BY o_custkey, l_suppkey
),
moves (kind, id, to_kind, to_id, weight) AS MATERIALIZED (
    SELECT 'customer', o_custkey, 'supplier', l_suppkey, weight FROM bought
    UNION ALL
    SELECT 'supplier', l_suppkey, 'customer', o_custkey, weight FROM bought
),
parties AS (
    SELECT kind, id, sum(weight)::BIGINT AS n_lines FROM moves GROUP BY kind, id
),
scores AS (
    SELECT 0 AS half_step, kind, id, 1::DOUBLE AS score FROM parties WHERE kind = 'customer'
    UNION ALL
    SELECT half_step + 1, to_kind, to_id, sum(weight * score) / sum(sum(weight * score)) OVER ()
    FROM scores
    JOIN moves USING (kind, id)
    WHERE half_step < 100
    GROUP BY half_step, to_kind, to_id
)
SELECT kind, id, n_lines, if(score < 1e-30, 0, score) AS score
FROM parties
JOIN scores USING (kind, id)
WHERE half_step >= 99
