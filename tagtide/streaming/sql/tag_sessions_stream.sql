WITH marked AS (
    SELECT tag, received_at,
           received_at > lag(received_at) OVER (PARTITION BY tag ORDER BY received_at) + INTERVAL 60 SECOND AS begins
    FROM uses
)
SELECT tag, min(received_at) AS started_at, max(received_at) AS last_at, count(*) AS n
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY tag ORDER BY received_at) AS episode FROM marked)
GROUP BY tag, episode
