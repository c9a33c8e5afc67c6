WITH shares AS (
    SELECT window_end, tag, lang, n AS lang_n,
           if(lang IS NULL, to_json({'count': n}), to_json({'lang': lang, 'count': n})) AS share
    FROM lang_window_counts
),
elements AS (
    SELECT window_end, rank, {'tag': tag, 'topLangs': list(share ORDER BY lang_n DESC, lang NULLS LAST)} AS element
    FROM global_entries JOIN shares USING (window_end, tag)
    GROUP BY window_end, rank, tag
)
SELECT window_end, to_json(list(element ORDER BY rank))::VARCHAR AS payload FROM elements GROUP BY window_end
