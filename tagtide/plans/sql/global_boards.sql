SELECT window_end, rank, tag, n FROM global_entries
