SELECT log_id, relay_id, received_at, element_no, lang, rank, tag, n FROM sent_entries
