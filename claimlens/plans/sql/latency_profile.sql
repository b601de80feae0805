-- Roundings are half away from zero on the exact quotient (integer arithmetic).
SELECT warehouse_size, CAST(count(*) AS BIGINT) AS query_count,
    CAST(sign(CAST(sum(execution_time) AS HUGEINT)) * ((2 * abs(CAST(sum(execution_time) AS HUGEINT)) * 10 + CAST(count(*) * 1000 AS HUGEINT)) // (2 * CAST(count(*) * 1000 AS HUGEINT))) AS DOUBLE) / 10 AS avg_exec_seconds,
    CAST(sign(CAST(max(execution_time) AS HUGEINT)) * ((2 * abs(CAST(max(execution_time) AS HUGEINT)) * 10 + CAST(1000 AS HUGEINT)) // (2 * CAST(1000 AS HUGEINT))) AS DOUBLE) / 10 AS max_exec_seconds,
    CAST(sign(CAST(sum(queued_overload_time) AS HUGEINT)) * ((2 * abs(CAST(sum(queued_overload_time) AS HUGEINT)) * 10 + CAST(count(*) * 1000 AS HUGEINT)) // (2 * CAST(count(*) * 1000 AS HUGEINT))) AS DOUBLE) / 10 AS avg_queue_seconds,
    CAST(sign(CAST(sum(compilation_time) AS HUGEINT)) * ((2 * abs(CAST(sum(compilation_time) AS HUGEINT)) * 10 + CAST(count(*) * 1000 AS HUGEINT)) // (2 * CAST(count(*) * 1000 AS HUGEINT))) AS DOUBLE) / 10 AS avg_compile_seconds,
    CAST(sign(CAST(sum(bytes_scanned) AS HUGEINT)) * ((2 * abs(CAST(sum(bytes_scanned) AS HUGEINT)) * 100 + CAST(count(*) * 1073741824 AS HUGEINT)) // (2 * CAST(count(*) * 1073741824 AS HUGEINT))) AS DOUBLE) / 100 AS avg_gb_scanned
FROM query_history
WHERE warehouse_name = 'CLAIMS_WH' AND execution_status = 'SUCCESS'
  AND start_time >= TIMESTAMP '2024-12-02 00:00:00' AND start_time < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY warehouse_size
