WITH usable AS (
    SELECT src, dst, weight
    FROM link_edges
    WHERE isfinite(weight) AND weight > 0
        AND src IN (SELECT vertex_id FROM link_vertices)
        AND dst IN (SELECT vertex_id FROM link_vertices)
),
pairs AS (
    SELECT src, dst, count(*) AS n_rows, sum(weight) AS weight FROM usable GROUP BY src, dst
)
SELECT *, weight / sum(weight) OVER (PARTITION BY src) AS probability FROM pairs
