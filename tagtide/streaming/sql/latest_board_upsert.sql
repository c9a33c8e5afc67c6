SELECT lang, rank, tag, n, window_end, (epoch(last_end) - epoch(window_end))::BIGINT AS age_s
FROM lang_entries JOIN last_published ON window_end <= last_end
QUALIFY window_end = max(window_end) OVER (PARTITION BY lang)
