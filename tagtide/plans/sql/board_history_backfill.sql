SELECT window_end, lang, row_number() OVER (PARTITION BY window_end, lang ORDER BY n DESC, tag)::INT AS rank, tag, n
FROM (
    SELECT time_bucket(INTERVAL 5 SECOND, created_at) + ahead AS window_end, lang, tag, count(*) AS n
    FROM unique_uses, slides
    WHERE created_at <= received_at
    GROUP BY ALL
)
QUALIFY rank <= 10
