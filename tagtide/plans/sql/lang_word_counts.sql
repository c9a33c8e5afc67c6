SELECT lang, word, count(*) AS n, starts_with(word, '#') AS is_tag
FROM (SELECT lang, unnest(words) AS word FROM deliveries)
GROUP BY lang, word
