WITH by_arrival AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS minute_start, tag, count(*) AS n,
           row_number() OVER (PARTITION BY minute_start ORDER BY n DESC, tag)::INT AS rank
    FROM uses
    WHERE created_at IS NOT NULL
    GROUP BY minute_start, tag
),
by_writing AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, created_at) AS minute_start, tag, count(*) AS n,
           row_number() OVER (PARTITION BY minute_start ORDER BY n DESC, tag)::INT AS rank
    FROM uses
    WHERE created_at IS NOT NULL
    GROUP BY minute_start, tag
)
SELECT minute_start, tag,
       if(a.rank <= 10, a.rank, NULL) AS arrival_rank, if(w.rank <= 10, w.rank, NULL) AS event_rank,
       coalesce(a.n, 0) AS arrival_n, coalesce(w.n, 0) AS event_n
FROM by_arrival a FULL JOIN by_writing w USING (minute_start, tag)
WHERE a.rank <= 10 OR w.rank <= 10
