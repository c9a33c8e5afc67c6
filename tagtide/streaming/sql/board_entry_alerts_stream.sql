SELECT window_end, lang, tag, rank, n
FROM lang_entries
QUALIFY coalesce(
    lag(window_end) OVER (PARTITION BY lang, tag ORDER BY window_end) < window_end - INTERVAL 300 SECOND, true
)
