WITH showing AS (
    SELECT lang, rank, tag, n
    FROM lang_entries
    WHERE lang IS NOT NULL AND window_end <= (SELECT last_end FROM last_published)
    QUALIFY window_end = max(window_end) OVER (PARTITION BY lang)
    UNION ALL
    SELECT NULL, rank, tag, n FROM global_entries WHERE window_end = (SELECT last_end FROM last_published)
)
SELECT grid.*, tag, n
FROM (SELECT * FROM table_panels, ranks) grid
LEFT JOIN showing ON showing.lang IS NOT DISTINCT FROM grid.lang AND showing.rank = grid.rank
