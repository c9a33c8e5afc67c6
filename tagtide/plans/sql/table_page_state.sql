WITH current_lists AS (
    SELECT log_id, element_no
    FROM sent_lists
    WHERE element_no = 0 OR lang IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY relay_id, lang ORDER BY received_at DESC, log_id DESC, element_no DESC) = 1
),
grid AS (SELECT * FROM (SELECT DISTINCT relay_id FROM relay_log), table_panels, ranks)
SELECT grid.*, tag, n
FROM grid
LEFT JOIN (SELECT * FROM sent_entries SEMI JOIN current_lists USING (log_id, element_no)) e
    ON e.relay_id = grid.relay_id AND e.lang IS NOT DISTINCT FROM grid.lang AND e.rank = grid.rank
