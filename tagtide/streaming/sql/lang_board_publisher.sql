WITH elements AS (
    SELECT window_end, lang,
           if(lang IS NULL, to_json({'topTags': board}), to_json({'lang': lang, 'topTags': board}))::VARCHAR AS element
    FROM (SELECT window_end, lang, list({'tag': tag, 'count': n} ORDER BY rank) AS board FROM lang_entries GROUP BY ALL)
)
SELECT window_end, count(element)::INT AS langs,
       concat('[', string_agg(element, ',' ORDER BY lang NULLS FIRST), ']') AS payload
FROM all_windows LEFT JOIN elements USING (window_end)
GROUP BY window_end
