"""Cross-source daily activity per machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.functions import patterns as P
from seclog.functions.timecols import duration_us, micros, utc_day
from seclog.operators.syslog import stored_syslog, with_record_fields

ROLLUP_COUNTS = ["syslog_rows", "ssh_records", "ssh_failures", "sudo_commands", "windows_events", "usb_events"]


def host_daily_rollup(raw: DataFrame, win: DataFrame, event_ids=P.USB_EVENT_IDS) -> DataFrame:
    """One row per (lower-cased host, UTC day) with any activity in syslog, SSH, sudo or Windows.

    Both sources become narrow rows of counters that are unioned and summed in a single
    aggregation (map-side combined), so there is one shuffle for the whole report.
    """
    rec = with_record_fields(stored_syslog(raw))
    sudo_ok = (F.col("program") == "sudo") & F.col("rest").rlike(P.SUDO_COMMAND)
    sys_rows = rec.select(
        F.lower("host").alias("host"), utc_day("ts").alias("day"),
        F.lit(1).cast("long").alias("syslog_rows"),
        F.col("rhost").isNotNull().cast("long").alias("ssh_records"),
        (F.col("authentication") == "failure").cast("long").alias("ssh_failures"),
        F.coalesce(sudo_ok, F.lit(False)).cast("long").alias("sudo_commands"),
        F.lit(0).cast("long").alias("windows_events"),
        F.lit(0).cast("long").alias("usb_events"),
    )
    w = win.filter(F.col("host.name").isNotNull())
    win_rows = w.select(
        F.lower("host.name").alias("host"), utc_day("ts").alias("day"),
        *[F.lit(0).cast("long").alias(c) for c in ROLLUP_COUNTS[:4]],
        F.lit(1).cast("long").alias("windows_events"),
        F.col("event_id").isin(*event_ids).cast("long").alias("usb_events"),
    )
    agg = sys_rows.unionByName(win_rows).groupBy("host", "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ROLLUP_COUNTS])
    any_activity = None
    for c in ROLLUP_COUNTS:
        t = F.col(c) > 0
        any_activity = t if any_activity is None else (any_activity | t)
    return agg.filter(any_activity)


def cross_platform_brute_force(records: DataFrame, failed_logon_events: DataFrame) -> DataFrame:
    """Addresses that failed both SSH and Windows logons within the same UTC hour.

    Each side is first reduced to one row per (address, hour), so the join never pairs
    individual attempts: ssh_failures / ssh_hosts from failed sshd records,
    windows_failures / windows_hosts from failed Windows logons (resent copies once).
    Host names differ in case for one machine; events without a host count as failures,
    but not as hosts.
    """
    from seclog.functions.timecols import utc_hour
    from seclog.operators.windows import failed_logon_rows
    ssh = (records.filter((F.col("authentication") == "failure") & (F.col("rhost") != ""))
           .groupBy(F.col("rhost").alias("address"), utc_hour("ts").alias("hour"))
           .agg(F.count(F.lit(1)).alias("ssh_failures"), F.count_distinct("host").alias("ssh_hosts")))
    win = (failed_logon_rows(failed_logon_events).filter(F.col("source").isNotNull())
           .groupBy(F.col("source").alias("address"), utc_hour("ts").alias("hour"))
           .agg(F.count_distinct(F.coalesce(F.lower("host_name"), F.lit("")), "log_name", "record_number").alias("windows_failures"),
                F.count_distinct(F.lower("host_name")).alias("windows_hosts")))
    return ssh.join(win, ["address", "hour"], "inner")


def sudo_after_break_in(logins: DataFrame, sudo: DataFrame, window: str = "60 minutes") -> DataFrame:
    """Sudo lines on a host in ``(login, login + window]`` of each suspicious login, by whatever user.

    An intruder may switch accounts, so only the host has to match. Both sides are cut into
    time slots of one window and a login enters its own slot and the next, so the join runs
    on (host, slot) and a busy host is spread over its slots. Repeated rows count once.
    """
    length = duration_us(window)
    slot = F.floor(micros("ts") / F.lit(length))
    entered = (logins.dropDuplicates(["ts", "host", "rhost", "user"])
               .select("host", F.col("ts").alias("login_ts"), "rhost", F.col("user").alias("login_user"),
                       F.explode(F.array(slot, slot + 1)).alias("_slot")))
    commands = (sudo.dropDuplicates(["ts", "host", "message"])
                .select("host", "ts", "message", "user", "sudo_user", "command", slot.alias("_slot")))
    after = micros("ts") - micros("login_ts")
    return (entered.join(commands, ["host", "_slot"]).filter((after > 0) & (after <= length))
            .select("host", "login_ts", "rhost", "login_user", "ts", "message", "user", "sudo_user", "command"))
