WITH contents AS (
    SELECT file_path, count(*) AS elements, count(event_time) AS timed,
        min(event_time) AS first_event, max(event_time) AS last_event
    FROM (SELECT file_path, element ->> 'timestamp' AS time_text, {{iso_time}} AS event_time FROM {{file_elements}})
    GROUP BY file_path
)
SELECT file_path,
    CASE
        WHEN json_valid(file_text) IS NOT TRUE THEN 'bad_json'
        WHEN regexp_matches(file_text, '^\s*\[') THEN 'ok'
        ELSE 'not_array'
    END AS status,
    CASE WHEN status = 'ok' THEN coalesce(elements, 0) END AS element_count,
    CASE WHEN status = 'ok' THEN coalesce(timed, 0) END AS timed_events,
    first_event, last_event,
    CASE WHEN file_text IS NOT NULL THEN nullif(first_value(file_path) OVER copies, file_path) END AS copy_of
FROM upload_files LEFT JOIN contents USING (file_path)
WINDOW copies AS (PARTITION BY file_text ORDER BY uploaded_at, file_path)
