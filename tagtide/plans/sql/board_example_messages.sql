WITH timed AS (SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS period_start, * FROM unique_uses),
boards AS (
    SELECT period_start, lang,
           row_number() OVER (PARTITION BY period_start, lang ORDER BY n DESC, tag)::INT AS rank, tag, n
    FROM (SELECT period_start, lang, tag, count(*) AS n FROM timed GROUP BY ALL)
    QUALIFY rank <= 10
),
examples AS (
    SELECT *, row_number() OVER (PARTITION BY period_start, lang, tag ORDER BY received_at DESC, message_id DESC)::INT
        AS example_no
    FROM (SELECT DISTINCT period_start, lang, tag, received_at, message_id FROM timed)
    QUALIFY example_no <= 3
)
SELECT b.*, example_no, message_id, text
FROM boards b
JOIN examples e ON e.period_start = b.period_start AND e.lang IS NOT DISTINCT FROM b.lang AND e.tag = b.tag
JOIN unique_messages USING (message_id)
