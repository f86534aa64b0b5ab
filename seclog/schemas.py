"""Declared schemas of every input and stored table (no schema inference anywhere)."""

from pyspark.sql import types as T

CONNECTION = T.StructType([
    T.StructField("rhost", T.StringType()),
    T.StructField("count", T.LongType()),
])
CONNECTIONS = T.ArrayType(CONNECTION)

RAW_SYSLOG = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("sender_ip", T.StringType()),
    T.StructField("message", T.StringType()),
])

WIN_EVENTS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("event_id", T.IntegerType()),
    T.StructField("host", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("log_name", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("record_number", T.LongType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
])

# When each Windows event first reached the collector.
WIN_ARRIVALS = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("log_name", T.StringType()),
    T.StructField("record_number", T.LongType()), T.StructField("received_at", T.TimestampType()),
])

# Which deliveries brought a received line, and when each one landed and was read by a stream run.
SYSLOG_ARRIVALS = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("sender_ip", T.StringType()),
    T.StructField("delivery_id", T.LongType()),
])
SYSLOG_DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("read_at", T.TimestampType()), T.StructField("run_id", T.LongType()),
])

PROBES = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("probe_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("is_up", T.BooleanType()),
])

# The security feed: every alert shape (ssh, usb, availability, sudo) united by name.
ALERTS = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("connections", CONNECTIONS),
    T.StructField("port", T.IntegerType()),
    T.StructField("resolved", T.BooleanType()),
    T.StructField("resolved_time", T.TimestampType()),
    T.StructField("probe_id", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("tty", T.StringType()),
    T.StructField("pwd", T.StringType()),
    T.StructField("sudo_user", T.StringType()),
    T.StructField("command", T.StringType()),
])
ALERT_HISTORY = ALERTS

# Column order of the feed as produced by the rules (rule first).
FEED_COLUMNS = [
    "rule", "alert_id", "ts", "host", "message", "count", "connections", "port",
    "resolved", "resolved_time", "probe_id", "user", "tty", "pwd", "sudo_user", "command",
]
ALERT_COLUMNS = [f.name for f in ALERTS.fields]

INGEST_COLUMNS = [
    "ts", "sender_ip", "message", "syslog5424_pri", "date", "host", "program",
    "header_ok", "destination", "event_date",
]

INGEST_ROWS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("sender_ip", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("syslog5424_pri", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("program", T.StringType()),
    T.StructField("header_ok", T.BooleanType()),
    T.StructField("destination", T.StringType()),
    T.StructField("event_date", T.DateType()),
])

BEATS_COLUMNS = [f.name for f in WIN_EVENTS.fields] + ["event_date"]

INCIDENT_COLUMNS = [
    "alert_id", "host", "port", "probe_id", "ts", "message", "resolved", "resolved_time",
]

SSH_ALERT_COLUMNS = ["host", "count", "connections", "message", "ts", "rule", "alert_id"]
USB_ALERT_COLUMNS = ["host", "message", "ts", "rule", "alert_id"]

# Stored ``siem`` table: ingest-shaped sudo rows and every alert shape, united by name.
SIEM = T.StructType(
    list(ALERTS.fields)
    + [f for f in INGEST_ROWS.fields if f.name not in {"ts", "host", "message", "event_date"}]
    + [T.StructField("change", T.StringType()), T.StructField("last_check_ts", T.TimestampType())]
)
