SELECT window_end, country,
       row_number() OVER (PARTITION BY window_end, country ORDER BY n DESC, tag)::INT AS rank, tag, n
FROM (SELECT window_end, place.country AS country, tag, count(*) AS n FROM window_uses GROUP BY ALL)
WHERE country IS NOT NULL
QUALIFY rank <= 10
