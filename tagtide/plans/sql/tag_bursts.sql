WITH minutes AS (
    SELECT *, coalesce(sum(n) OVER (
        PARTITION BY tag ORDER BY epoch(minute_start) RANGE BETWEEN 900 PRECEDING AND 60 PRECEDING
    ), 0)::BIGINT AS prior_n
    FROM (SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS minute_start, tag, count(*) AS n FROM uses GROUP BY ALL)
)
SELECT minute_start, tag, n, prior_n, (n - prior_n / 15) / sqrt(prior_n / 15 + 1) AS score
FROM minutes
WHERE n >= 3 AND 5 * n > prior_n
  AND minute_start >= (SELECT time_bucket(INTERVAL 1 MINUTE, min(received_at)) + INTERVAL 15 MINUTE FROM messages)
