SELECT window_end - INTERVAL 60 SECOND AS window_start, window_end, tag, n FROM window_counts
