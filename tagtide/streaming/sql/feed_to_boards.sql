WITH words AS (
    SELECT received_at, lang, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS tag
    FROM decoded_lines
    WHERE kind = 'message'
)
SELECT window_end, lang, row_number() OVER (PARTITION BY window_end, lang ORDER BY n DESC, tag)::INT AS rank, tag, n
FROM (
    SELECT time_bucket(INTERVAL 5 SECOND, received_at) + ahead AS window_end, lang, tag, count(*) AS n
    FROM words, slides
    WHERE starts_with(tag, '#')
    GROUP BY ALL
)
QUALIFY rank <= 10
