SELECT window_end, panel, rank, tag, n, axis_max, n / axis_max AS bar FROM chart_entries
