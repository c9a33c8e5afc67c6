SELECT window_end, lang, rank, tag, n FROM lang_entries
