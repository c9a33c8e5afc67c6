WITH RECURSIVE numbered AS (
    SELECT window_end, count(tag) AS n, row_number() OVER (ORDER BY window_end) AS window_no
    FROM all_windows LEFT JOIN window_uses USING (window_end)
    GROUP BY window_end
),
walk AS (
    SELECT 0::BIGINT AS window_no, false AS is_stop, 0 AS blanks
    UNION ALL
    SELECT numbered.window_no, blanks > 3, if(blanks > 3, 0, blanks + (n = 0)::INT)
    FROM walk JOIN numbered ON numbered.window_no = walk.window_no + 1
)
SELECT row_number() OVER (ORDER BY window_end) AS stop_no, window_end, n
FROM walk JOIN numbered USING (window_no)
WHERE is_stop
