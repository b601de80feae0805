SELECT warehouse_name, CAST(sum(credits_used) AS DECIMAL(38,4)) AS credits_24h,
    CAST(round(sum(credits_used) * 2.0, 2) AS DECIMAL(38,2)) AS estimated_cost_usd_24h,
    sum(execution_time) / 60000.0 AS active_minutes_24h,
    sum(queued_overload_time) / 60000.0 AS minutes_queries_waited_24h,
    CAST(count(DISTINCT query_id) AS BIGINT) AS query_count_24h
FROM query_history
WHERE start_time >= TIMESTAMP '2024-12-31 00:00:00' AND start_time < TIMESTAMP '2025-01-01 00:00:00'
  AND warehouse_name IS NOT NULL
GROUP BY warehouse_name
