-- Kept loads of the yearly claims table: the current state and the states at past moments.
current_loads AS (
    SELECT data_year, max(load_id) AS load_id FROM load_history GROUP BY data_year
),
current_state AS (
    SELECT h.* FROM load_history h JOIN current_loads c ON h.data_year = c.data_year AND h.load_id = c.load_id
),
loads_2024_10_15 AS (
    SELECT data_year, max(load_id) AS load_id FROM load_history
    WHERE loaded_at <= TIMESTAMP '2024-10-15 00:00:00' GROUP BY data_year
),
state_2024_10_15 AS (
    SELECT h.* FROM load_history h JOIN loads_2024_10_15 c ON h.data_year = c.data_year AND h.load_id = c.load_id
),
loads_2024_11_01 AS (
    SELECT data_year, max(load_id) AS load_id FROM load_history
    WHERE loaded_at <= TIMESTAMP '2024-11-01 00:00:00' GROUP BY data_year
),
state_2024_11_01 AS (
    SELECT h.* FROM load_history h JOIN loads_2024_11_01 c ON h.data_year = c.data_year AND h.load_id = c.load_id
),
loads_before_7 AS (
    SELECT data_year, max(load_id) AS load_id FROM load_history WHERE load_id < 7 GROUP BY data_year
),
state_before_7 AS (
    SELECT h.* FROM load_history h JOIN loads_before_7 c ON h.data_year = c.data_year AND h.load_id = c.load_id
)
