WITH RECURSIVE members AS (
    SELECT message_id, message_id AS root_id, 0::BIGINT AS depth
    FROM unique_messages
    WHERE reply_to IS NULL OR reply_to NOT IN (SELECT message_id FROM messages)
    UNION ALL
    SELECT reply.message_id, root_id, depth + 1
    FROM members JOIN unique_messages reply ON reply.reply_to = members.message_id
),
leading_tags AS (
    SELECT root_id, tag AS top_tag, count(*) AS top_n
    FROM members JOIN unique_uses USING (message_id)
    GROUP BY root_id, tag
    QUALIFY row_number() OVER (PARTITION BY root_id ORDER BY top_n DESC, tag) = 1
)
SELECT *
FROM (SELECT root_id, count(*) AS messages, max(depth) AS depth FROM members GROUP BY root_id HAVING count(*) >= 2)
LEFT JOIN leading_tags USING (root_id)
