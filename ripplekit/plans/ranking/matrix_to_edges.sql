WITH well_formed AS (
    SELECT matrix_id
    FROM (SELECT *, count(*) OVER (PARTITION BY matrix_id) AS n FROM matrix_rows)
    GROUP BY matrix_id
    HAVING bool_and(coalesce(
        row_index BETWEEN 0 AND n - 1
            AND len(cells) = n
            AND len(list_filter(cells, lambda cell: isfinite(cell) AND cell >= 0)) = n,
        false
    ))
),
cells AS (
    SELECT matrix_id, (generate_subscripts(cells, 1) - 1)::INT AS src, row_index AS dst, unnest(cells) AS weight
    FROM matrix_rows
    SEMI JOIN well_formed USING (matrix_id)
),
tested AS (
    SELECT matrix_id, bool_and(abs(total - 1) <= 1e-9) AS is_stochastic
    FROM (SELECT matrix_id, src, sum(weight) AS total FROM cells GROUP BY matrix_id, src)
    GROUP BY matrix_id
)
SELECT matrix_id, src, dst, weight, is_stochastic FROM cells JOIN tested USING (matrix_id) WHERE weight <> 0
