WITH RECURSIVE newest_uses AS MATERIALIZED (
    SELECT window_end, max(received_at) AS newest_use FROM window_uses GROUP BY window_end
),
arrivals AS MATERIALIZED (SELECT min(received_at) AS first_arrival, max(received_at) AS last_arrival FROM messages),
-- Each board with the number of empty ones before it in its run.
walk AS (
    SELECT time_bucket(INTERVAL 5 SECOND, first_arrival) + INTERVAL 5 SECOND AS window_end, 1::BIGINT AS run_no,
           first_arrival AS started_at, 0 AS blanks
    FROM arrivals
    WHERE first_arrival IS NOT NULL
    UNION ALL
    SELECT window_end + INTERVAL 5 SECOND, run_no + (blanks = 4)::INT, if(blanks = 4, window_end, started_at),
           if(blanks = 4, 0, blanks + coalesce(newest_use < started_at, true)::INT)
    FROM walk LEFT JOIN newest_uses USING (window_end), arrivals
    WHERE blanks < 4 OR window_end <= last_arrival
),
run_entries AS (
    SELECT window_end, tag, count(*) AS n,
           row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, tag)::INT AS rank
    FROM walk JOIN window_uses USING (window_end)
    WHERE received_at >= started_at
    GROUP BY window_end, tag
    QUALIFY rank <= 10
)
SELECT window_end, run_no, if(blanks = 4, 'stop', 'forward') AS action, rank, tag, n
FROM walk LEFT JOIN run_entries USING (window_end)
