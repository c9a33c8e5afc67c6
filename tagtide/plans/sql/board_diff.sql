SELECT coalesce(later.window_end, earlier.window_end + INTERVAL 5 SECOND) AS window_end,
       coalesce(later.lang, earlier.lang) AS lang,
       coalesce(later.tag, earlier.tag) AS tag,
       CASE WHEN earlier.tag IS NULL THEN 'entered' WHEN later.tag IS NULL THEN 'left' ELSE 'stayed' END AS status,
       earlier.rank AS old_rank, later.rank AS new_rank, earlier.n AS old_n, later.n AS new_n
FROM lang_entries earlier
FULL JOIN lang_entries later
    ON later.window_end = earlier.window_end + INTERVAL 5 SECOND
    AND later.lang IS NOT DISTINCT FROM earlier.lang
    AND later.tag = earlier.tag
