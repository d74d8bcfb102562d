WITH RECURSIVE usable AS (
    SELECT src, dst, weight
    FROM link_edges
    WHERE isfinite(weight) AND weight > 0
        AND src IN (SELECT vertex_id FROM link_vertices)
        AND dst IN (SELECT vertex_id FROM link_vertices)
),
links AS MATERIALIZED (
    SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS probability FROM usable
),
ranks AS (
    SELECT 0 AS iteration, vertex_id, 1 / count(*) OVER () AS rank FROM link_vertices
    UNION ALL
    SELECT iteration + 1, vertex_id, 0.85 * coalesce(inflow, 0) + 0.15 * avg(rank) OVER ()
    FROM ranks
    LEFT JOIN (
        SELECT dst, sum(probability * rank) AS inflow FROM links JOIN ranks ON src = vertex_id GROUP BY dst
    ) ON dst = vertex_id
    WHERE iteration < 100
)
SELECT vertex_id, rank, rank / sum(rank) OVER () AS rank_share FROM ranks WHERE iteration = 100
