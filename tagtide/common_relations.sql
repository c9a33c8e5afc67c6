-- Relations that the SQL statements of the queries share, for the default settings.
WITH RECURSIVE

-- Messages with their words and tags.
deliveries AS (
    SELECT *,
           coalesce(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+'), []) AS words,
           list_filter(words, lambda word: starts_with(word, '#')) AS tags
    FROM messages
),
unique_messages AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
),
uses AS (SELECT * EXCLUDE (text, words, tags), unnest(tags) AS tag FROM deliveries),
unique_uses AS (SELECT * EXCLUDE (text, words, tags), unnest(tags) AS tag FROM unique_messages),

-- Sliding windows and boards. An instant lies in the windows that end one to twelve slides after its pane starts.
slides AS (SELECT to_seconds(5 * step) AS ahead FROM range(1, 13) AS steps (step)),
ranks AS (SELECT rank::INT AS rank FROM range(1, 11) AS positions (rank)),
window_messages AS (
    SELECT time_bucket(INTERVAL 5 SECOND, received_at) + ahead AS window_end, lang, len(tags) AS tag_count
    FROM deliveries, slides
),
all_windows AS (
    SELECT unnest(generate_series(min(window_end), max(window_end), INTERVAL 5 SECOND)) AS window_end
    FROM window_messages
),
window_uses AS (SELECT time_bucket(INTERVAL 5 SECOND, received_at) + ahead AS window_end, uses.* FROM uses, slides),
window_counts AS (SELECT window_end, tag, count(*) AS n FROM window_uses GROUP BY ALL),
lang_window_counts AS (SELECT window_end, lang, tag, count(*) AS n FROM window_uses GROUP BY ALL),
global_entries AS (
    SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag)::INT AS rank, tag, n
    FROM window_counts
    QUALIFY rank <= 10
),
lang_entries AS (
    SELECT window_end, lang, row_number() OVER (PARTITION BY window_end, lang ORDER BY n DESC, tag)::INT AS rank, tag, n
    FROM lang_window_counts
    QUALIFY rank <= 10
),

-- The dashboard pages.
last_published AS (
    SELECT time_bucket(INTERVAL 5 SECOND, max(received_at)) + INTERVAL 5 SECOND AS last_end FROM messages
),
shown_languages AS (SELECT code AS lang, name FROM languages ANTI JOIN blocked_langs USING (code)),
table_panels AS (SELECT lang, name FROM shown_languages UNION ALL SELECT NULL, NULL),
chart_languages AS (SELECT unnest(['en', 'th', 'ja', 'ko', 'ar', 'de', 'fr', 'it', 'nl']) AS lang),
chart_entries AS (
    SELECT *, greatest(max(n) OVER (PARTITION BY window_end, panel), 5) AS axis_max
    FROM (
        SELECT window_end, 'glob' AS panel, rank, tag, n FROM global_entries
        UNION ALL
        SELECT * FROM lang_entries SEMI JOIN chart_languages USING (lang)
    )
    QUALIFY count(*) OVER (PARTITION BY window_end, panel) = 10
),

-- Tags used together.
holdings AS (SELECT DISTINCT message_id, tag FROM unique_uses),
holders AS (SELECT tag, count(*) AS held FROM holdings GROUP BY tag),
joint_uses AS (
    SELECT a.tag, b.tag AS other, count(*) AS together
    FROM holdings a JOIN holdings b ON a.message_id = b.message_id AND a.tag <> b.tag
    GROUP BY ALL
    HAVING together >= 2
),

-- The receiver's raw lines.
line_members AS (
    SELECT line_id, received_at, line,
           if(json_type(doc, '$.id') LIKE '%BIGINT', try_cast(doc ->> '$.id' AS BIGINT), NULL) AS id,
           if(json_type(doc, '$.user.id') LIKE '%BIGINT', try_cast(doc ->> '$.user.id' AS BIGINT), NULL) AS author_id,
           if(json_type(doc, '$.delete.id') LIKE '%BIGINT', try_cast(doc ->> '$.delete.id' AS BIGINT), NULL) AS deleted,
           if(json_type(doc, '$.limit.missed') LIKE '%BIGINT', try_cast(doc ->> '$.limit.missed' AS BIGINT), NULL)
               AS missed,
           if(json_type(doc, '$.text') = 'VARCHAR', doc ->> '$.text', NULL) AS text,
           if(json_type(doc, '$.lang') = 'VARCHAR', doc ->> '$.lang', NULL) AS lang,
           try_cast(regexp_extract(doc ->> '$.created_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$') AS TIMESTAMPTZ)
               AS created_at
    FROM (SELECT *, if(json_valid(line), line, NULL) AS doc FROM feed_lines)
),
decoded_lines AS (
    SELECT *,
           CASE
               WHEN line IS NULL OR regexp_full_match(line, '[ \t\n\x0B\f\r]*') THEN 'blank'
               WHEN id IS NOT NULL AND text IS NOT NULL THEN 'message'
               WHEN deleted IS NOT NULL THEN 'delete'
               WHEN missed IS NOT NULL THEN 'limit'
               ELSE 'invalid'
           END AS kind
    FROM line_members
),

-- The relay log: readable board messages, their lists and the entries of those.
readable_events AS (
    SELECT log_id, relay_id, received_at, event, json_extract(doc, '$[*]') AS items
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM relay_log)
    WHERE event IN ('topTags', 'topTagByLangs') AND json_type(doc) = 'ARRAY'
),
sent_lists AS (
    SELECT log_id, relay_id, received_at, 0 AS element_no, NULL::VARCHAR AS lang, items
    FROM readable_events
    WHERE event = 'topTags'
    UNION ALL
    SELECT log_id, relay_id, received_at, element_no,
           if(json_type(element, '$.lang') = 'VARCHAR', element ->> '$.lang', NULL),
           json_extract(element, '$.topTags[*]')
    FROM (
        SELECT * EXCLUDE (items), unnest(items) AS element, generate_subscripts(items, 1)::INT AS element_no
        FROM readable_events
        WHERE event = 'topTagByLangs'
    )
),
sent_entries AS (
    SELECT * EXCLUDE (item),
           if(json_type(item, '$.tag') = 'VARCHAR', item ->> '$.tag', NULL) AS tag,
           if(json_type(item, '$.count') LIKE '%BIGINT', try_cast(item ->> '$.count' AS BIGINT), NULL) AS n
    FROM (SELECT * EXCLUDE (items), generate_subscripts(items, 1)::INT AS rank, unnest(items) AS item FROM sent_lists)
),
drawn_lists AS (
    SELECT relay_id, if(element_no = 0, 'glob', lang) AS panel, log_id, element_no,
           row_number() OVER (PARTITION BY relay_id, panel ORDER BY received_at, log_id, element_no) AS frame,
           count(*) OVER (PARTITION BY relay_id, panel) AS frames
    FROM sent_lists
    WHERE len(items) = 10 AND (element_no = 0 OR lang IN (SELECT lang FROM chart_languages))
),

-- The idle rule, walked one global board at a time.
relay_boards AS (
    SELECT log_id, relay_id, received_at, len(items) = 0 AS is_empty,
           row_number() OVER (PARTITION BY relay_id ORDER BY received_at, log_id) AS board_no
    FROM readable_events
    WHERE event = 'topTags'
),
idle_walk AS (
    SELECT log_id, relay_id, board_no, false AS is_stop, is_empty::INT AS blanks FROM relay_boards WHERE board_no = 1
    UNION ALL
    SELECT b.log_id, b.relay_id, b.board_no, w.blanks > 3, if(w.blanks > 3, 0, w.blanks + b.is_empty::INT)
    FROM idle_walk w JOIN relay_boards b ON b.relay_id = w.relay_id AND b.board_no = w.board_no + 1
)
