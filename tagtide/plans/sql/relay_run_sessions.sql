WITH stretches AS (
    SELECT l.relay_id, log_id, received_at, event, is_stop,
           count(*) FILTER (is_stop) OVER (
               PARTITION BY l.relay_id ORDER BY received_at, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier_stops
    FROM relay_log l LEFT JOIN idle_walk USING (log_id)
),
during_runs AS (
    SELECT *
    FROM stretches
    QUALIFY bool_or(event = 'browser') OVER (PARTITION BY relay_id, earlier_stops ORDER BY received_at, log_id)
)
SELECT relay_id, row_number() OVER (PARTITION BY relay_id ORDER BY earlier_stops) AS run_no,
       min(received_at) AS started_at, max(received_at) FILTER (is_stop) AS stopped_at,
       count(*) FILTER (event = 'browser') AS visits, count(*) FILTER (NOT is_stop) AS boards
FROM during_runs
GROUP BY relay_id, earlier_stops
