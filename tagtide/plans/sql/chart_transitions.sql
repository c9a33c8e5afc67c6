WITH bars AS (
    SELECT d.relay_id, panel, frame, frames, tag, min(rank) AS rank
    FROM drawn_lists d JOIN sent_entries USING (log_id, element_no)
    WHERE tag IS NOT NULL
    GROUP BY ALL
)
SELECT relay_id, panel, frame, tag,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'stayed' END AS status,
       old_rank, new_rank
FROM (SELECT relay_id, panel, frame, tag, rank AS new_rank FROM bars)
FULL JOIN (SELECT relay_id, panel, frame + 1 AS frame, tag, rank AS old_rank FROM bars WHERE bars.frame < frames)
    USING (relay_id, panel, frame, tag)
