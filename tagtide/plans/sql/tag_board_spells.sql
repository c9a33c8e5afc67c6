WITH marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY lang, tag ORDER BY window_end)
        IS DISTINCT FROM window_end - INTERVAL 5 SECOND AS begins
    FROM lang_entries
)
SELECT lang, tag, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS windows,
       min(rank) AS best_rank, max(n) AS peak_n
FROM (SELECT *, count_if(begins) OVER (PARTITION BY lang, tag ORDER BY window_end) AS spell FROM marked)
GROUP BY lang, tag, spell
