WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end, scope, lang ORDER BY n DESC, tag) <= 10 AS is_listed
    FROM (
        SELECT window_end, 'lang' AS scope, lang, tag, n FROM lang_window_counts
        UNION ALL
        SELECT window_end, 'global', NULL, tag, n FROM window_counts
    )
)
SELECT window_end, scope, lang,
       count_if(is_listed)::INT AS entries,
       entries = 10 AS complete,
       (sum(n) FILTER (is_listed))::BIGINT AS board_sum,
       board_sum / sum(n) AS coverage
FROM ranked
GROUP BY window_end, scope, lang
