"""Explicit input schemas. Schema inference is never used, so a malformed file cannot change a column type."""

READINGS = (
    "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE, arrived_ms BIGINT"
)
MESSAGES = "topic_partition BIGINT, msg_offset BIGINT, appended_ms BIGINT, value STRING"
# A message split into multiple records during repair has one row per record; ``line`` is its zero-based index.
ACCEPTED_MESSAGES = f"{MESSAGES}, line INT"
MERGED_MESSAGES = f"{MESSAGES}, order_ms BIGINT, seq BIGINT"
MESSAGE_SENDERS = "msg_offset BIGINT, topic_partition BIGINT, sender_id BIGINT"

ALLOWLIST = "id STRING, time_name STRING"
ALLOWLIST_LOADS = "loaded_ms BIGINT, id STRING"
TEMPERATURES = "sensor STRING, temp DOUBLE"
SENSOR_REGISTRY = "id STRING, city_id BIGINT, dept_id BIGINT"
CITIES = "id BIGINT, name STRING"
DEPARTMENTS = "dept_id BIGINT, dept_name STRING, parent_id BIGINT, city_id BIGINT"

LANDED_LOG = "value STRING, dt STRING, file_name STRING"
READING_LINES = "value STRING, layout STRING, file_name STRING"
EVENTS = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
