WITH busiest AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY lang_rows DESC, lang)::INT AS lang_rank
    FROM (SELECT window_end, lang, count(*) AS lang_rows FROM window_messages WHERE lang IS NOT NULL GROUP BY ALL)
    QUALIFY lang_rank <= 4
)
SELECT window_end, lang, lang_rank, lang_rows, rank, tag, n FROM busiest JOIN lang_entries USING (window_end, lang)
