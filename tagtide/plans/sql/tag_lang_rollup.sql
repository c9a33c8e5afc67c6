WITH timed AS (SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS minute_start, lang, tag FROM uses)
SELECT minute_start, 'lang_tag' AS level, lang, tag, count(*) AS n FROM timed GROUP BY minute_start, lang, tag
UNION ALL
SELECT minute_start, 'tag', NULL, tag, count(*) FROM timed GROUP BY minute_start, tag
UNION ALL
SELECT minute_start, 'lang', lang, NULL, count(*) FROM timed GROUP BY minute_start, lang
UNION ALL
SELECT minute_start, 'all', NULL, NULL, count(*) FROM timed GROUP BY minute_start
