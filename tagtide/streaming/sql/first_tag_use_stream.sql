SELECT tag, received_at AS first_seen, message_id, author_id, lang
FROM uses
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY received_at, message_id) = 1
