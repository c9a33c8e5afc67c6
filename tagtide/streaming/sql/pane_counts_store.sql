SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS pane_start, lang, tag, count(*) AS n FROM uses GROUP BY ALL
