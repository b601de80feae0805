-- uses: warehouse_phases
WITH before AS (
    SELECT *, max(done) OVER (PARTITION BY warehouse_name ORDER BY s, done, query_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM phases
),
marked AS (
    SELECT *, sum(CASE WHEN latest IS NULL OR s - latest > 60000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY warehouse_name ORDER BY s, done, query_id ROWS UNBOUNDED PRECEDING) AS spell
    FROM before
),
spells AS (
    SELECT warehouse_name, spell, min(s) AS a, max(done) + 60000000 AS b, count(*) AS n, sum(credits_used) AS credits,
        sum(greatest(0, done - greatest(s, coalesce(latest, s)))) AS busy
    FROM marked GROUP BY ALL
)
SELECT warehouse_name, make_timestamp(a) AS spell_start, make_timestamp(b) AS spell_end, n AS query_count,
    CAST(credits AS DECIMAL(38,4)) AS credits_used, busy / 1000000 AS busy_seconds, (b - a - busy) / 1000000 AS idle_seconds
FROM spells
