-- The elements of the files that are one JSON array.
SELECT file_path, generate_subscripts(elements, 1) - 1 AS element_index, unnest(elements) AS element
FROM (
    SELECT file_path, json_extract(CASE WHEN json_valid(file_text) THEN file_text END, '$[*]') AS elements
    FROM upload_files
)
