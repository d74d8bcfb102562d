WITH usable AS (
    SELECT src, dst, weight
    FROM link_edges
    WHERE isfinite(weight) AND weight > 0
        AND src IN (SELECT vertex_id FROM link_vertices)
        AND dst IN (SELECT vertex_id FROM link_vertices)
),
counted AS (
    SELECT
        vertex_id,
        coalesce(outbound.n, 0) AS n_out,
        coalesce(inbound.n, 0) AS n_in,
        coalesce(recorded.n, 0) - coalesce(outbound.n, 0) AS n_rejected,
        coalesce(total, 0) AS out_weight
    FROM link_vertices
    LEFT JOIN (SELECT src, count(*) AS n, sum(weight) AS total FROM usable GROUP BY src) AS outbound
        ON outbound.src = vertex_id
    LEFT JOIN (SELECT dst, count(*) AS n FROM usable GROUP BY dst) AS inbound ON inbound.dst = vertex_id
    LEFT JOIN (SELECT src, count(*) AS n FROM link_edges GROUP BY src) AS recorded ON recorded.src = vertex_id
)
SELECT
    *,
    CASE
        WHEN n_out = 0 AND n_in = 0 THEN 'isolated'
        WHEN n_out = 0 THEN 'dangling'
        WHEN abs(out_weight - 1) <= 1e-9 THEN 'ok'
        ELSE 'unscaled'
    END AS status
FROM counted
