"""Schemas for the two core row types: topic messages and parsed requests.

All timestamps are ``TIMESTAMP_NTZ`` values in UTC. Every request column is nullable.
"""


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema such as ``"a int, b string"``."""
    return [field.split()[0] for field in schema.split(",")]


LOG_SCHEMA = (
    "host string, time timestamp_ntz, time_bucket string, method string, url string, "
    "response string, bytes int, referer string, useragent string, latency int"
)
LOG_COLUMNS = column_names(LOG_SCHEMA)

# Requests have no ID, so these columns serve as the natural key.
REQUEST_KEY = ["host", "time", "method", "url"]

MESSAGE_ID_SCHEMA = "msg_partition bigint, msg_offset bigint"
MESSAGE_ID = column_names(MESSAGE_ID_SCHEMA)

MESSAGE_SCHEMA = f"{MESSAGE_ID_SCHEMA}, arrived_at timestamp_ntz, value binary"
MESSAGE_COLUMNS = column_names(MESSAGE_SCHEMA)

# Defines a total ordering of messages across all topic partitions.
ARRIVAL_ORDER = ["arrived_at", *MESSAGE_ID]
