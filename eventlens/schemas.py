"""Explicit schemas. Schema inference is never used, so empty or malformed input cannot change a job's columns."""

TEXT_FIELDS = ("user_id", "event_type", "product_id")
EVENT_FIELDS = (*TEXT_FIELDS, "timestamp", "price")

CATALOG_SCHEMA = "product_id STRING, category STRING"
LOG_SCHEMA = (
    "log_partition BIGINT, log_offset BIGINT, appended_at TIMESTAMP, payload BINARY"
)
LAKE_SCHEMA = "product_id STRING, user_id STRING, event_type STRING, event_time TIMESTAMP, price INT, category STRING"
DOCUMENTS_SCHEMA = "document_id STRING, user_id STRING, event_type STRING, product_id STRING, time_text STRING, price DOUBLE"
REQUESTS_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, request_body STRING"
UPLOADS_SCHEMA = "file_path STRING, uploaded_at TIMESTAMP, file_text STRING"
DELIVERIES_SCHEMA = (
    "log_partition BIGINT, log_offset BIGINT, pod STRING, received_at TIMESTAMP"
)
SEND_ATTEMPTS_SCHEMA = "pod STRING, attempted_at TIMESTAMP, error_text STRING"
SAMPLES_SCHEMA = (
    "service STRING, pod STRING, metric_name STRING, label_map MAP<STRING, STRING>, "
    "sampled_at TIMESTAMP, sample_value DOUBLE"
)
OFFSETS_SCHEMA = (
    "consumer_group STRING, topic STRING, partition_id BIGINT, polled_at TIMESTAMP, "
    "end_offset BIGINT, committed_offset BIGINT"
)
TICKS_SCHEMA = (
    "service STRING, tick_at TIMESTAMP, consumer_lag DOUBLE, p95_delay_ms DOUBLE, "
    "in_rate DOUBLE, out_rate DOUBLE, replicas INT"
)
RUNS_SCHEMA = (
    "run_id BIGINT, service STRING, scenario STRING, scaler STRING, "
    "started_at TIMESTAMP, ended_at TIMESTAMP, notes STRING"
)

TABLE_SCHEMAS = {
    "product_catalog": CATALOG_SCHEMA,
    "event_log": LOG_SCHEMA,
    "event_lake": LAKE_SCHEMA,
    "event_documents": DOCUMENTS_SCHEMA,
    "pushed_requests": REQUESTS_SCHEMA,
    "upload_files": UPLOADS_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "send_attempts": SEND_ATTEMPTS_SCHEMA,
    "metric_samples": SAMPLES_SCHEMA,
    "partition_offsets": OFFSETS_SCHEMA,
    "scaler_ticks": TICKS_SCHEMA,
    "experiment_runs": RUNS_SCHEMA,
}
