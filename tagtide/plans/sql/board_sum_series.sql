WITH settings AS (
    SELECT relay_id, if(element_no = 0, 'glob', lang) AS series, received_at, coalesce(total, 0)::BIGINT AS value
    FROM sent_lists
    LEFT JOIN (SELECT log_id, element_no, sum(n) AS total FROM sent_entries GROUP BY ALL) USING (log_id, element_no)
    WHERE series IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY relay_id, series, received_at ORDER BY log_id DESC, element_no DESC) = 1
),
seconds AS (
    SELECT relay_id,
           unnest(generate_series(date_trunc('second', min(received_at)), max(received_at), INTERVAL 1 SECOND)) AS t
    FROM relay_log
    GROUP BY relay_id
),
grid AS (SELECT * FROM (SELECT DISTINCT relay_id, series FROM settings) JOIN seconds USING (relay_id))
SELECT grid.*, value
FROM grid ASOF JOIN settings s ON s.relay_id = grid.relay_id AND s.series = grid.series AND grid.t >= s.received_at
