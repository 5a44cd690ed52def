-- The report files after each path's last save or deletion.
SELECT path, report, is_dir, text, modified_at, NULL::BIGINT AS event_id
FROM report_files
WHERE path NOT IN (SELECT path FROM file_events)
UNION ALL
SELECT path, report, false, text, event_at, event_id
FROM file_events
QUALIFY row_number() OVER (PARTITION BY path ORDER BY event_at DESC, event_id DESC) = 1
    AND NOT is_delete
