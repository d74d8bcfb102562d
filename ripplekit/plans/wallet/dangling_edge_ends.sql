SELECT
    'transfers' AS edge_table, edge_id, 'src' AS edge_end, src AS missing_id,
    coalesce(len(transactions), 0) AS n_entries
FROM transfers ANTI JOIN wallet_users ON src = user_id
UNION ALL
SELECT 'transfers', edge_id, 'dst', dst, coalesce(len(transactions), 0)
FROM transfers ANTI JOIN wallet_users ON dst = user_id
UNION ALL
SELECT 'device_payments', edge_id, 'user_id', user_id, coalesce(len(payments), 0)
FROM device_payments ANTI JOIN wallet_users USING (user_id)
UNION ALL
SELECT 'device_payments', edge_id, 'device_id', device_id, coalesce(len(payments), 0)
FROM device_payments ANTI JOIN devices USING (device_id)
