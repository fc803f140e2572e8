SELECT log_partition, log_offset, reason, octet_length(payload)::INT AS payload_bytes
FROM {{judged_messages}}
WHERE reason IS NOT NULL
