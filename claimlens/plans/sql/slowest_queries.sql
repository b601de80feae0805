-- Roundings are half away from zero on the exact quotient (integer arithmetic).
SELECT CAST(row_number() OVER (ORDER BY execution_time DESC, query_id) AS INTEGER) AS rank,
    query_id, query_type, warehouse_size, substr(query_text, 1, 80) AS query_preview,
    CAST(sign(CAST(execution_time AS HUGEINT)) * ((2 * abs(CAST(execution_time AS HUGEINT)) * 100 + CAST(60000 AS HUGEINT)) // (2 * CAST(60000 AS HUGEINT))) AS DOUBLE) / 100 AS exec_minutes,
    CAST(sign(CAST(queued_overload_time AS HUGEINT)) * ((2 * abs(CAST(queued_overload_time AS HUGEINT)) * 10 + CAST(1000 AS HUGEINT)) // (2 * CAST(1000 AS HUGEINT))) AS DOUBLE) / 10 AS queued_seconds,
    CAST(sign(CAST(bytes_scanned AS HUGEINT)) * ((2 * abs(CAST(bytes_scanned AS HUGEINT)) * 100 + CAST(1073741824 AS HUGEINT)) // (2 * CAST(1073741824 AS HUGEINT))) AS DOUBLE) / 100 AS gb_scanned, rows_produced
FROM query_history
WHERE warehouse_name = 'CLAIMS_WH' AND execution_status = 'SUCCESS'
  AND start_time >= TIMESTAMP '2024-12-25 00:00:00' AND start_time < TIMESTAMP '2025-01-01 00:00:00'
ORDER BY rank LIMIT 20
