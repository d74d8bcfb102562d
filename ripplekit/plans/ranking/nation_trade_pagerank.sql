WITH RECURSIVE links AS MATERIALIZED (
    SELECT
        c_nationkey AS src,
        s_nationkey AS dst,
        count(*) AS weight,
        count(*) / sum(count(*)) OVER (PARTITION BY c_nationkey) AS probability
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN supplier ON l_suppkey = s_suppkey
    WHERE c_nationkey IN (SELECT n_nationkey FROM nation) AND s_nationkey IN (SELECT n_nationkey FROM nation)
    GROUP BY c_nationkey, s_nationkey
),
ranks AS (
    SELECT 0 AS iteration, n_nationkey, n_name, 1 / count(*) OVER () AS rank FROM nation
    UNION ALL
    SELECT iteration + 1, n_nationkey, n_name, 0.85 * coalesce(inflow, 0) + 0.15 * avg(rank) OVER ()
    FROM ranks
    LEFT JOIN (
        SELECT dst, sum(probability * rank) AS inflow FROM links JOIN ranks ON src = n_nationkey GROUP BY dst
    ) ON dst = n_nationkey
    WHERE iteration < 100
)
SELECT n_nationkey, n_name, coalesce(sold, 0)::BIGINT AS lines_sold, rank
FROM ranks
LEFT JOIN (SELECT dst, sum(weight) AS sold FROM links GROUP BY dst) ON dst = n_nationkey
WHERE iteration = 100
