WITH RECURSIVE usable AS (
    SELECT src, dst, weight
    FROM link_edges
    WHERE isfinite(weight) AND weight > 0
        AND src IN (SELECT vertex_id FROM link_vertices)
        AND dst IN (SELECT vertex_id FROM link_vertices)
),
-- Even half steps go along the links and odd ones against them.
moves (parity, origin, target, weight) AS MATERIALIZED (
    SELECT 0, src, dst, weight FROM usable UNION ALL SELECT 1, dst, src, weight FROM usable
),
scores AS (
    SELECT 0 AS half_step, vertex_id, 1::DOUBLE AS score FROM link_vertices
    UNION ALL
    SELECT half_step + 1, target, sum(weight * score) / sum(sum(weight * score)) OVER ()
    FROM scores
    JOIN moves ON parity = half_step % 2 AND origin = vertex_id
    WHERE half_step < 100
    GROUP BY half_step, target
)
SELECT
    vertex_id,
    coalesce(max(score) FILTER (half_step = 99), 0) AS authority,
    coalesce(max(score) FILTER (half_step = 100), 0) AS hub
FROM link_vertices
LEFT JOIN (SELECT * FROM scores WHERE half_step >= 99 AND score >= 1e-30) USING (vertex_id)
GROUP BY vertex_id
