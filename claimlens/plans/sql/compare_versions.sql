-- uses: history
SELECT 'current' AS version_label, data_year, CAST(count(*) AS BIGINT) AS row_count FROM current_state GROUP BY data_year
UNION ALL
SELECT 'as_of_2024_11_01', data_year, count(*) FROM state_2024_11_01 GROUP BY data_year
