WITH credits AS (
    SELECT repost.received_at, repost.tags AS kept, unnest(original.tags) AS tag
    FROM unique_messages repost JOIN unique_messages original ON repost.repost_of = original.message_id
    WHERE repost.message_id <> original.message_id
      AND repost.received_at BETWEEN original.received_at AND original.received_at + INTERVAL 600 SECOND
)
SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS minute_start, tag, count(*) AS credited_n,
       count(*) FILTER (NOT list_contains(kept, tag)) AS lost_n
FROM credits
GROUP BY ALL
