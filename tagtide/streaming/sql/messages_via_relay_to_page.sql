WITH RECURSIVE published AS (
    SELECT window_end, count(tag) = 0 AS is_empty, row_number() OVER (ORDER BY window_end) AS window_no
    FROM all_windows LEFT JOIN global_entries USING (window_end)
    GROUP BY window_end
),
walk AS (
    SELECT 0::BIGINT AS window_no, false AS is_stop, 0 AS blanks, 0::BIGINT AS withheld
    UNION ALL
    SELECT published.window_no, blanks > 3, if(blanks > 3, 0, blanks + is_empty::INT), withheld + (blanks > 3)::INT
    FROM walk JOIN published ON published.window_no = walk.window_no + 1
),
verdicts AS (SELECT window_end, is_stop, withheld FROM walk JOIN published USING (window_no)),
replacements AS (
    SELECT window_end, NULL::VARCHAR AS lang, NULL::VARCHAR AS name FROM verdicts WHERE NOT is_stop
    UNION ALL
    SELECT DISTINCT window_end, lang, name FROM lang_entries JOIN shown_languages USING (lang)
),
cells AS (
    SELECT grid.*, tag, n, lag(tag) OVER in_time AS old_tag, lag(n) OVER in_time AS old_n
    FROM (SELECT * FROM replacements, ranks) grid
    LEFT JOIN (
        SELECT * FROM lang_entries WHERE lang IS NOT NULL
        UNION ALL
        SELECT window_end, NULL, rank, tag, n FROM global_entries
    ) e ON e.window_end = grid.window_end AND e.lang IS NOT DISTINCT FROM grid.lang AND e.rank = grid.rank
    WINDOW in_time AS (PARTITION BY grid.lang, grid.rank ORDER BY grid.window_end)
)
SELECT window_end, lang, name, rank, tag, n, withheld
FROM cells JOIN verdicts USING (window_end)
WHERE tag IS DISTINCT FROM old_tag OR n IS DISTINCT FROM old_n
