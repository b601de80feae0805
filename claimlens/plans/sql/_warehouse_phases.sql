-- Times of each logged query in microseconds: start, end of compiling, end of waiting, end.
phases AS (
    SELECT warehouse_name, query_id, credits_used, s, s + c AS compiled, s + c + q AS waited, s + c + q + x AS done
    FROM (
        SELECT *, epoch_us(start_time) AS s, 1000 * greatest(0, coalesce(compilation_time, 0)) AS c,
            1000 * greatest(0, coalesce(queued_overload_time, 0)) AS q, 1000 * greatest(0, coalesce(execution_time, 0)) AS x
        FROM query_history WHERE warehouse_name IS NOT NULL
    )
)
