SELECT lang, tag, count(*) AS n, min(received_at) AS first_seen, max(received_at) AS last_seen FROM uses GROUP BY ALL
