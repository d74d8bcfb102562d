WITH usable AS (
    SELECT src, dst, weight
    FROM link_edges
    WHERE isfinite(weight) AND weight > 0
        AND src IN (SELECT vertex_id FROM link_vertices)
        AND dst IN (SELECT vertex_id FROM link_vertices)
),
links AS MATERIALIZED (
    SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS probability FROM usable
),
priors AS (
    SELECT vertex_id, if(isfinite(prior_weight) AND prior_weight > 0, prior_weight, 0) AS amount FROM link_vertices
),
started AS (
    SELECT vertex_id, if(sum(amount) OVER () > 0, amount / sum(amount) OVER (), 1 / count(*) OVER ()) AS start_rank
    FROM priors
),
sent AS (
    SELECT dst, sum(probability * start_rank) AS amount FROM links JOIN started ON src = vertex_id GROUP BY dst
)
SELECT
    vertex_id, start_rank, coalesce(amount, 0) AS inflow, 0.85 * coalesce(amount, 0) + 0.15e0 / count(*) OVER () AS rank
FROM started
LEFT JOIN sent ON dst = vertex_id
