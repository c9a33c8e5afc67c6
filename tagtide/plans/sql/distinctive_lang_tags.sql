WITH shares AS (
    SELECT *, (sum(n) OVER (PARTITION BY tag))::BIGINT AS tag_n,
           sum(n) OVER (PARTITION BY lang) / sum(n) OVER () AS lang_share
    FROM (SELECT lang, tag, count(*) AS n FROM uses GROUP BY ALL)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY n / tag_n DESC, n DESC, tag)::INT AS rank,
       tag, n, tag_n, n / tag_n / lang_share AS lift
FROM shares
WHERE n >= 3
QUALIFY rank <= 10
