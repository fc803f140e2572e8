-- The log with `body`: the payload if it is one UTF-8 JSON object.
SELECT *, CASE WHEN json_valid(payload_text) AND regexp_matches(payload_text, '^\s*\{') THEN payload_text END AS body
FROM (SELECT *, try(decode(payload)) AS payload_text FROM event_log)
