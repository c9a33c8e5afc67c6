SELECT window_end, lang, coalesce(lang, 'null') || ' :' AS header,
       string_agg(' (' || tag || ',' || n || ')', '' ORDER BY rank) AS line
FROM lang_entries
GROUP BY window_end, lang
