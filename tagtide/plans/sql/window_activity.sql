SELECT window_end, coalesce(messages, 0) AS messages, coalesce(tagged, 0) AS tagged, coalesce(n, 0) AS n,
       coalesce(tags, 0) AS tags
FROM all_windows
LEFT JOIN (
    SELECT window_end, count(*) AS messages, count(*) FILTER (tag_count > 0) AS tagged FROM window_messages GROUP BY ALL
) USING (window_end)
LEFT JOIN (
    SELECT window_end, count(*) AS n, count(DISTINCT tag) AS tags FROM window_uses GROUP BY ALL
) USING (window_end)
