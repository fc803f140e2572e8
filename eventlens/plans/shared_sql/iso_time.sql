-- `time_text` read as an ISO-8601 date-time; no zone means UTC.
CASE
    WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
    WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN try_cast(time_text AS TIMESTAMPTZ)
END
