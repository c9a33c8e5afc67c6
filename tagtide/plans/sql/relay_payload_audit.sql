SELECT log_id, relay_id, 'unreadable' AS fault
FROM relay_log ANTI JOIN readable_events USING (log_id)
WHERE event IN ('topTags', 'topTagByLangs')
UNION
SELECT log_id, relay_id, 'too_long' FROM sent_entries WHERE rank > 10
UNION
SELECT log_id, relay_id, 'unsorted'
FROM sent_entries
QUALIFY n > lag(n) OVER (PARTITION BY log_id, element_no ORDER BY rank)
UNION
SELECT log_id, relay_id, 'repeated_tag'
FROM sent_entries
GROUP BY log_id, relay_id, element_no, tag
HAVING count(tag) > 1
UNION
SELECT log_id, relay_id, 'incomplete_entry' FROM sent_entries WHERE tag IS NULL OR n IS NULL
UNION
SELECT log_id, relay_id, 'repeated_lang' FROM sent_lists GROUP BY log_id, relay_id, lang HAVING count(lang) > 1
