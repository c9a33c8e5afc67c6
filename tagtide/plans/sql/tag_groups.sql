WITH RECURSIVE links AS (
    SELECT j.tag, j.other
    FROM joint_uses j JOIN holders a ON a.tag = j.tag JOIN holders b ON b.tag = j.other
    WHERE 10 * together >= a.held + b.held - together
),
reachable AS (
    SELECT tag, tag AS reached FROM links
    UNION
    SELECT links.other, reached FROM reachable JOIN links USING (tag) WHERE reached < links.other
)
SELECT tag, min(reached) AS group_tag, count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reachable
GROUP BY tag
