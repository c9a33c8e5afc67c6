WITH spec_windows AS (
    SELECT *, unnest(generate_series(slide_s, window_s, slide_s)) AS ahead_s
    FROM board_specs
    WHERE prefix <> '' AND k >= 1 AND slide_s > 0 AND slide_s % 5 = 0
      AND window_s > 0 AND window_s % nullif(slide_s, 0) = 0
),
counts AS (
    SELECT spec_id, k, to_timestamp(floor(epoch(received_at) / slide_s) * slide_s + ahead_s) AS window_end, term,
           count(*) AS n
    FROM (SELECT received_at, lang, unnest(words) AS term FROM deliveries) w
    JOIN spec_windows s ON starts_with(term, prefix) AND (s.lang IS NULL OR s.lang = w.lang)
    GROUP BY ALL
)
SELECT spec_id, window_end,
       row_number() OVER (PARTITION BY spec_id, window_end ORDER BY n DESC, term)::INT AS rank, term, n
FROM counts
QUALIFY rank <= k
