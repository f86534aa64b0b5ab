"""The security feed: latest versions, the united feed, idempotent appends and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.functions.alerts import alert_json, sudo_alert_id
from seclog.functions.timecols import utc_day
from seclog.operators.common import union_all


def latest_view(history: DataFrame) -> DataFrame:
    """One row per alert_id: its resolved version (greatest resolved_time) if any, else any version.

    The feed is a change log in which an incident appears once when opened and again
    when resolved; other alert kinds keep NULL ``resolved``.
    """
    cols = S.ALERT_COLUMNS
    # Resolved first, then the latest resolution; the remaining keys only make the pick
    # deterministic when versions of one id disagree.
    order = F.struct(F.coalesce(F.col("resolved"), F.lit(False)), F.col("resolved_time"),
                     F.col("ts"), F.col("rule"), F.col("host"), F.col("message"))
    return (history.groupBy("alert_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r"))
            .select("_r.*"))


def incident_versions(history: DataFrame) -> DataFrame:
    """All stored versions of every id that has an outage incident.

    Other alerts, the bulk of the feed, are gone before versions are sorted and grouped. An
    id stored under several rules keeps all its versions, so the latest one is the same.
    """
    ids = history.filter(F.col("rule") == "availability").select("alert_id").distinct()
    return history.join(ids, "alert_id", "left_semi")


def open_incidents(latest: DataFrame) -> DataFrame:
    return (latest.filter((F.col("rule") == "availability") & (F.col("resolved") == F.lit(False)))
            .select("alert_id", "host", "port", "probe_id", "ts"))


def alert_counts_daily(latest: DataFrame) -> DataFrame:
    open_ = (F.col("rule") == "availability") & (F.col("resolved") == F.lit(False))
    return (latest.groupBy("rule", utc_day("ts").alias("day"))
            .agg(F.count_distinct("alert_id").alias("alerts"),
                 F.count_distinct("host").alias("hosts"),
                 F.sum(F.when(open_, 1).otherwise(0)).cast("long").alias("still_open")))


def sudo_feed_rows(sudo: DataFrame) -> DataFrame:
    """Parsed sudo lines as feed rows: message is the raw line, fields NULL where unparsed."""
    return sudo.select(
        F.lit("sudo").alias("rule"),
        sudo_alert_id("host", "ts", "message").alias("alert_id"),
        "ts", "host", "message", "user", "tty", "pwd", "sudo_user", "command",
    )


def conform(df: DataFrame, columns=S.FEED_COLUMNS, schema=S.ALERTS) -> DataFrame:
    """Project onto the feed's columns; columns a shape lacks are NULL of the feed's type."""
    types = {f.name: f.dataType for f in schema.fields}
    present = set(df.columns)
    return df.select(*[(F.col(c).cast(types[c]) if c in present else F.lit(None).cast(types[c])).alias(c)
                       for c in columns])


def security_feed(sudo: DataFrame, ssh: DataFrame, usb: DataFrame, incidents: DataFrame) -> DataFrame:
    """UNION ALL by name of sudo records, SSH and USB alerts and availability incidents."""
    return union_all([
        conform(sudo_feed_rows(sudo)),
        conform(ssh),
        conform(usb),
        conform(incidents.withColumn("rule", F.lit("availability"))),
    ])


def not_yet_stored(alerts: DataFrame, stored: DataFrame) -> DataFrame:
    """New alerts whose id is not in the stored feed, one row per id."""
    return (alerts.join(stored.select("alert_id").distinct(), "alert_id", "left_anti")
            .dropDuplicates(["alert_id"]).select(*alerts.columns))


def export_json(latest: DataFrame) -> DataFrame:
    """One JSON document per alert: non-NULL fields in column order, ts named '@timestamp'."""
    return latest.select("alert_id", alert_json(S.ALERT_COLUMNS).alias("json"))
