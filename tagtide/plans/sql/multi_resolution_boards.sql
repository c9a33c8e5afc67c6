SELECT span_s, period_start, lang,
       row_number() OVER (PARTITION BY span_s, period_start, lang ORDER BY n DESC, tag)::INT AS rank, tag, n
FROM (
    SELECT span_s, to_timestamp(floor(epoch(received_at) / span_s) * span_s) AS period_start, lang, tag, count(*) AS n
    FROM uses, (VALUES (60), (600), (3600), (86400)) AS spans (span_s)
    GROUP BY ALL
)
QUALIFY rank <= 10
