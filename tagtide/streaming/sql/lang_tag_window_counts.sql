SELECT window_end, lang, tag, n FROM lang_window_counts
