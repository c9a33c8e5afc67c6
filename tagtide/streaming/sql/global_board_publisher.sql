SELECT window_end, count(tag)::INT AS entries,
       coalesce(to_json(list({'tag': tag, 'count': n} ORDER BY rank) FILTER (n > 0))::VARCHAR, '[]') AS payload
FROM all_windows LEFT JOIN global_entries USING (window_end)
GROUP BY window_end
