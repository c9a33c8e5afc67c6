SELECT *
FROM (
    SELECT message_id, received_at, lang, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS tag
    FROM deliveries
)
WHERE starts_with(tag, '#')
