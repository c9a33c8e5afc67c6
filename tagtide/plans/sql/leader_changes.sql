WITH changes AS (
    SELECT lang, window_end, tag, n, lag(tag) OVER (PARTITION BY lang ORDER BY window_end) AS previous_tag
    FROM lang_entries
    WHERE rank = 1
    QUALIFY previous_tag IS DISTINCT FROM tag
)
SELECT *, (epoch(lead(window_end) OVER (PARTITION BY lang ORDER BY window_end)) - epoch(window_end))::BIGINT AS held_s
FROM changes
