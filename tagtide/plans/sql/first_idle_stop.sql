WITH fourth_empty AS (
    SELECT relay_id, board_no
    FROM relay_boards
    WHERE is_empty
    QUALIFY row_number() OVER (PARTITION BY relay_id ORDER BY board_no) = 4
)
SELECT r.relay_id, stop.log_id AS stop_log_id, stop.received_at AS stopped_at,
       coalesce(f.board_no, (SELECT count(*) FROM relay_boards b WHERE b.relay_id = r.relay_id)) AS forwarded
FROM (SELECT DISTINCT relay_id FROM relay_log) r
LEFT JOIN fourth_empty f ON f.relay_id = r.relay_id
LEFT JOIN relay_boards stop ON stop.relay_id = r.relay_id AND stop.board_no = f.board_no + 1
