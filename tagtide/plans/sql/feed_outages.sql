WITH outages AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS gap_start, received_at AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
    FROM messages
    QUALIFY gap_us > 20000000
)
SELECT gap_start, gap_end, gap_us, count(DISTINCT message_id) AS backlog
FROM outages LEFT JOIN messages ON created_at > gap_start AND created_at < gap_end AND received_at >= gap_end
GROUP BY ALL
