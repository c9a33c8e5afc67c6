SELECT message_id, u.tag, u.window_end, rank, n
FROM (
    SELECT DISTINCT message_id, tag, lang, time_bucket(INTERVAL 5 SECOND, received_at) AS window_end FROM unique_uses
) u
LEFT JOIN lang_entries b ON b.window_end = u.window_end AND b.lang IS NOT DISTINCT FROM u.lang AND b.tag = u.tag
