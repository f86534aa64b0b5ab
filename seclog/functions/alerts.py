"""Alert fields: stable ids, alert texts and JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seclog.functions import patterns as P
from seclog.functions.timecols import iso_millis, micros


def alert_id(*parts) -> Column:
    """SHA-256 hex of the parts joined by '|'; timestamps enter as epoch microseconds.

    The id depends only on the rule's key columns, so a retried run produces the same id
    and an anti join on it makes writes idempotent.
    """
    cols = []
    for p in parts:
        c = F.col(p) if isinstance(p, str) else p
        cols.append(c.cast("string"))
    return F.sha2(F.concat_ws("|", *cols), 256)


def ts_key(c) -> Column:
    return micros(c).cast("string")


def ssh_alert_id(host="host", ts="ts") -> Column:
    return alert_id(F.lit("ssh"), host, ts_key(ts))


def usb_alert_id(host="host", ts="ts") -> Column:
    return alert_id(F.lit("usb"), host, ts_key(ts))


def incident_alert_id(host="host", port="port", probe_id="probe_id", ts="ts") -> Column:
    return alert_id(F.lit("availability"), host, port, probe_id, ts_key(ts))


def sudo_alert_id(host="host", ts="ts", message="message") -> Column:
    return alert_id(F.lit("sudo"), host, ts_key(ts), message)


def ssh_message(count="count") -> Column:
    c = F.col(count) if isinstance(count, str) else count
    return F.concat(F.lit(P.SSH_MESSAGE_PREFIX), c.cast("string"), F.lit(" "))


def alert_json(df_columns: list[str]) -> Column:
    """One JSON object per alert: non-NULL fields in column order, ts named '@timestamp'.

    Timestamps are rendered as UTC text with milliseconds; NULL fields are left out.
    """
    fields = []
    for name in df_columns:
        c = F.col(name)
        if name in ("ts", "resolved_time"):
            c = iso_millis(c)
        fields.append(c.alias("@timestamp" if name == "ts" else name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
