SELECT feed_id, window_end, lang,
       row_number() OVER (PARTITION BY feed_id, window_end, lang ORDER BY n DESC, tag)::INT AS rank, tag, n
FROM (
    SELECT feed_id, window_end, lang, entry.tag AS tag, max(entry.count) AS n
    FROM (SELECT feed_id, window_end, lang, unnest(top_tags) AS entry FROM shard_boards)
    WHERE entry.tag IS NOT NULL AND entry.count IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 10
