SELECT line_id, kind, id AS message_id, created_at, author_id, lang, text FROM decoded_lines WHERE kind = 'message'
UNION ALL
SELECT line_id, kind, deleted, NULL, NULL, NULL, NULL FROM decoded_lines WHERE kind <> 'message'
