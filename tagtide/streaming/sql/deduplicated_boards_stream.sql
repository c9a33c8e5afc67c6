SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag)::INT AS rank, tag, n
FROM (
    SELECT time_bucket(INTERVAL 5 SECOND, received_at) + ahead AS window_end, tag, count(*) AS n
    FROM unique_uses, slides
    GROUP BY ALL
)
QUALIFY rank <= 10
