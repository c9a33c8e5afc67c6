SELECT window_end, tag, lang, rank, board.n,
       row_number() OVER (PARTITION BY window_end, tag ORDER BY part.n DESC, lang NULLS LAST)::INT AS lang_rank,
       part.n AS lang_n
FROM global_entries board JOIN lang_window_counts part USING (window_end, tag)
