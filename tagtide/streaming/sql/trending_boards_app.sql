SELECT window_end, 'lang' AS scope, lang, rank, tag, n FROM lang_entries
UNION ALL
SELECT window_end, 'global', NULL, rank, tag, n FROM global_entries
