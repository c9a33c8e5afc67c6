SELECT lang, name,
       CASE
           WHEN lang IN (SELECT code FROM blocked_langs) THEN 'blocked'
           WHEN lang IN (SELECT code FROM languages) THEN 'shown'
           ELSE 'unlisted'
       END AS visibility,
       coalesce(messages, 0) AS messages,
       coalesce(occurrences, 0)::BIGINT AS n,
       coalesce(occurrences, 0) / nullif((SELECT count(*) FROM uses), 0) AS share
FROM (SELECT lang, count(*) AS messages, sum(len(tags)) AS occurrences FROM deliveries GROUP BY lang)
FULL JOIN (SELECT code AS lang, name FROM languages) USING (lang)
