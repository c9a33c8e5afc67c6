SELECT panel, rank, tag, n, window_end, axis_max
FROM chart_entries
WHERE window_end <= (SELECT last_end FROM last_published)
QUALIFY window_end = max(window_end) OVER (PARTITION BY panel)
