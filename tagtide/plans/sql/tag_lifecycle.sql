WITH lives AS (
    SELECT tag, count(*) AS n, min(received_at) AS first_seen, max(received_at) AS last_seen,
           count(DISTINCT lang) + bool_or(lang IS NULL)::INT AS langs
    FROM uses
    GROUP BY tag
),
peaks AS (
    SELECT tag, n AS peak_n, window_end AS peak_end
    FROM window_counts
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY n DESC, window_end) = 1
)
SELECT * FROM lives JOIN peaks USING (tag)
