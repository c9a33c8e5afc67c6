SELECT id AS message_id,
       last(lang ORDER BY received_at, line_id) AS lang,
       last(text ORDER BY received_at, line_id) AS text,
       count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received
FROM decoded_lines
WHERE kind = 'message' AND id NOT IN (SELECT deleted FROM decoded_lines WHERE kind = 'delete')
GROUP BY id
