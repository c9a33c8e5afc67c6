WITH boards AS (SELECT window_end, lang, list(tag) AS tags FROM lang_entries GROUP BY ALL)
SELECT a.window_end, a.lang AS lang_a, b.lang AS lang_b, len(list_intersect(a.tags, b.tags))::INT AS shared,
       shared / len(list_distinct(a.tags || b.tags)) AS overlap
FROM boards a JOIN boards b ON a.window_end = b.window_end AND a.lang < b.lang
WHERE shared > 0
