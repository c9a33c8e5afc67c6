WITH timed AS (SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS period_start, * FROM uses),
totals AS (
    SELECT period_start, tag, count(*) AS n, count(repost_of) AS repost_n, count(DISTINCT author_id) AS authors
    FROM timed
    GROUP BY ALL
),
busiest AS (
    SELECT period_start, tag, author_id AS top_author_id, count(*) AS top_author_n
    FROM timed
    WHERE author_id IS NOT NULL
    GROUP BY period_start, tag, author_id
    QUALIFY row_number() OVER (PARTITION BY period_start, tag ORDER BY top_author_n DESC, author_id) = 1
)
SELECT period_start, row_number() OVER (PARTITION BY period_start ORDER BY n DESC, tag)::INT AS rank,
       tag, n, repost_n, authors, top_author_id, top_author_n
FROM totals LEFT JOIN busiest USING (period_start, tag)
QUALIFY rank <= 10
