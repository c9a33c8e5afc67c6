SELECT d.relay_id, panel, rank, tag, n, greatest(max(n) OVER (PARTITION BY d.relay_id, panel), 5) AS axis_max, log_id
FROM drawn_lists d JOIN sent_entries USING (log_id, element_no)
WHERE frame = frames
