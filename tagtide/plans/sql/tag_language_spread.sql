SELECT *, row_number() OVER in_order::INT AS step, first_value(lang) OVER in_order AS origin_lang,
       epoch_us(first_seen) - epoch_us(first_value(first_seen) OVER in_order) AS lag_us
FROM (SELECT tag, lang, count(*) AS n, min(received_at) AS first_seen FROM uses WHERE lang <> 'und' GROUP BY ALL)
WINDOW in_order AS (PARTITION BY tag ORDER BY first_seen, lang)
QUALIFY count(*) OVER (PARTITION BY tag) >= 2
