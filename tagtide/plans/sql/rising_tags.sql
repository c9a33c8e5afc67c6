WITH gains AS (
    SELECT later.window_end, later.tag, later.n, coalesce(earlier.n, 0) AS previous_n, later.n - previous_n AS gain
    FROM window_counts later
    LEFT JOIN window_counts earlier
        ON earlier.tag = later.tag AND earlier.window_end = later.window_end - INTERVAL 60 SECOND
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, tag)::INT AS rank,
       tag, n, previous_n, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 10
