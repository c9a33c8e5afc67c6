SELECT window_end, lang, name, rank, tag, n
FROM (SELECT DISTINCT window_end, lang, name, ranks.rank FROM lang_entries JOIN shown_languages USING (lang), ranks)
LEFT JOIN lang_entries USING (window_end, lang, rank)
