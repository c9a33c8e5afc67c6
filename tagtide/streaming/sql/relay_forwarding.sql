SELECT log_id, e.relay_id, event, if(is_stop, 'stop', 'forward') AS action,
       coalesce(last_value(w.blanks IGNORE NULLS) OVER (PARTITION BY e.relay_id ORDER BY received_at, log_id), 0)
           AS blanks
FROM readable_events e LEFT JOIN idle_walk w USING (log_id)
