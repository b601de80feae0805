-- uses: warehouse_phases
WITH spans AS (
    SELECT warehouse_name, compiled AS a, waited AS b, 0 AS runs FROM phases WHERE waited > compiled
    UNION ALL SELECT warehouse_name, waited, done, 1 FROM phases WHERE done > waited
),
cut AS (
    SELECT warehouse_name, runs, m, greatest(a, m * 60000000) AS a, least(b, (m + 1) * 60000000) AS b
    FROM (SELECT *, unnest(range(a // 60000000, (b - 1) // 60000000 + 1)) AS m FROM spans)
),
moments AS (
    SELECT s.warehouse_name, s.m, s.a, count(*) FILTER (o.runs = 1) AS running, count(*) FILTER (o.runs = 0) AS waiting
    FROM (SELECT DISTINCT warehouse_name, m, a FROM cut) s JOIN cut o ON o.warehouse_name = s.warehouse_name AND o.m = s.m AND o.a <= s.a AND o.b > s.a
    GROUP BY ALL
),
peaks AS (SELECT warehouse_name, m, max(running) AS r, max(waiting) AS w FROM moments GROUP BY ALL)
SELECT c.warehouse_name, make_timestamp(c.m * 60000000) AS minute_start, any_value(r) AS peak_running, any_value(w) AS peak_waiting,
    coalesce(sum(b - a) FILTER (runs = 1), 0) / 60000000 AS avg_running, coalesce(sum(b - a) FILTER (runs = 0), 0) / 60000000 AS avg_waiting
FROM cut c JOIN peaks p ON p.warehouse_name = c.warehouse_name AND p.m = c.m GROUP BY c.warehouse_name, c.m
