SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag)::INT AS rank, tag, n
FROM (SELECT window_end, tag, count(*) AS n FROM window_uses ANTI JOIN blocked_langs ON lang = code GROUP BY ALL)
QUALIFY rank <= 10
