SELECT window_end, lang,
       row_number() OVER (PARTITION BY window_end, lang ORDER BY authors DESC, tag)::INT AS rank, tag, authors, n
FROM (
    SELECT window_end, lang, tag, count(DISTINCT author_id) AS authors, count(*) AS n
    FROM window_uses
    WHERE author_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 10
