"""Streaming jobs run to completion over delivered tables, with their stored results read back.

Each run gets a fresh folder under the session's checkpoint root for its checkpoint
and its output tables; the stream consumes everything available (``availableNow``)
and stops, and the function returns what the job stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.functions.timecols import as_utc, duration_us, micros
from seclog.operators import lateness as LT
from seclog.operators import syslog as SL
from seclog.operators.ssh import SSH_DEFAULTS, rank_connections, ssh_alerts
from seclog.operators.windows import latest_ts, rank_usb_hosts, select_channels, usb_alerts, usb_events
from seclog.session import run_folder
from seclog.sources.tables import (read_input, read_syslog, read_syslog_lines, read_table, read_win_arrivals,
                                   read_windows_events, stream_table)
from seclog.streaming import jobs


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    run = run_folder(spark, name)
    return f"{run}/store", f"{run}/checkpoint"


def read_ingest(spark: SparkSession, store: str) -> DataFrame:
    """Stored ingest rows: the syslog table and the sudo rows of the siem table."""
    syslog = read_table(spark, store, "syslog", S.INGEST_ROWS).select(*S.INGEST_COLUMNS)
    siem = (read_table(spark, store, "siem", S.SIEM).filter(F.col("destination") == "siem")
            .select(*S.INGEST_COLUMNS))
    return syslog.unionByName(siem)


def read_alerts(spark: SparkSession, store: str, rule: str, columns: list[str]) -> DataFrame:
    return read_table(spark, store, "siem", S.SIEM).filter(F.col("rule") == rule).select(*columns)


def ingest_syslog_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    store, ck = _folders(spark, "ingest-syslog-stream")
    jobs.ingest_syslog_stream(stream_table(spark, root, "raw_syslog", max_files), store, ck).awaitTermination()
    return read_ingest(spark, store)


def ingest_syslog_text(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Everything stored from the syslog text files in a folder, read as a stream."""
    store, ck = _folders(spark, "ingest-syslog-text")
    jobs.ingest_syslog_stream(read_syslog_lines(spark, path, stream=True, max_files=max_files), store, ck).awaitTermination()
    return read_ingest(spark, store)


def ingest_windows_stream(spark: SparkSession, root: str, run_at=None) -> DataFrame:
    if run_at is None:
        run_at = latest_ts(read_windows_events(spark, root))
    store, ck = _folders(spark, "ingest-windows-stream")
    jobs.ingest_windows_stream(stream_table(spark, root, "win_events"), store, ck, run_at).awaitTermination()
    return read_table(spark, store, "beats", S.WIN_EVENTS).select(*S.BEATS_COLUMNS)


def _ssh_stream_store(spark: SparkSession, root: str, delay: str) -> str:
    store, ck = _folders(spark, "ssh-alert-stream")
    stored = SL.stored_syslog(stream_table(spark, root, "raw_syslog"))
    jobs.ssh_alert_stream(stored, store, ck, delay=delay).awaitTermination()
    return store


def ssh_alert_stream(spark: SparkSession, root: str, delay: str = "1 minute") -> DataFrame:
    return read_alerts(spark, _ssh_stream_store(spark, root, delay), "ssh", S.SSH_ALERT_COLUMNS)


def _usb_stream_store(spark: SparkSession, root: str, delay: str, run_at=None) -> str:
    if run_at is None:
        run_at = latest_ts(read_windows_events(spark, root))
    store, ck = _folders(spark, "usb-alert-stream")
    beats = select_channels(stream_table(spark, root, "win_events"), run_at)
    jobs.usb_alert_stream(beats, store, ck, delay=delay).awaitTermination()
    return store


def usb_alert_stream(spark: SparkSession, root: str, delay: str = "1 minute") -> DataFrame:
    return read_alerts(spark, _usb_stream_store(spark, root, delay), "usb", S.USB_ALERT_COLUMNS)


def availability_stream(spark: SparkSession, root: str) -> DataFrame:
    store, ck = _folders(spark, "availability-stream")
    jobs.availability_stream(stream_table(spark, root, "probes"), store, ck).awaitTermination()
    return read_alerts(spark, store, "availability", S.INCIDENT_COLUMNS + ["change"])


def break_in_stream(spark: SparkSession, root: str) -> DataFrame:
    """Accepted logins after many failures that the continuous job had flagged by the newest line."""
    store, ck = _folders(spark, "break-in-stream")
    jobs.break_in_stream(SL.stored_syslog(stream_table(spark, root, "raw_syslog")), store, ck).awaitTermination()
    return read_table(spark, store, "break_ins", jobs.BREAK_INS).select(*jobs.BREAK_INS.names)


def unchecked_services_stream(spark: SparkSession, root: str) -> DataFrame:
    """Silent periods of services that the continuous job had reported by the newest check."""
    store, ck = _folders(spark, "unchecked-services-stream")
    jobs.unchecked_services_stream(stream_table(spark, root, "probes"), store, ck).awaitTermination()
    return read_alerts(spark, store, "unchecked", ["host", "port", "last_check_ts", "ts"])


def failed_login_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    store, ck = _folders(spark, "failed-login-counts")
    stored = SL.stored_syslog(stream_table(spark, root, "raw_syslog"))
    jobs.failed_login_counts_stream(stored, store, ck).awaitTermination()
    return jobs.failed_login_counts(read_table(spark, store, "failed_login_counts", jobs.FAILED_COUNT_ROWS))


def _gap(rule: str, replay: DataFrame, emitted: DataFrame, latest, delay_us: int, has_count: bool) -> DataFrame:
    def side(df: DataFrame, count_name: str, conn_name: str, mark: str) -> DataFrame:
        count = F.col("count") if has_count else F.lit(None).cast("long")
        conn = F.col("connections") if has_count else F.lit(None).cast(S.CONNECTIONS)
        return df.select("host", "ts", count.alias(count_name), conn.alias(conn_name), F.lit(True).alias(mark))

    j = side(replay, "replay_count", "_rc", "_r").join(side(emitted, "stream_count", "_ec", "_e"), ["host", "ts"],
                                                         "full_outer")
    if latest is None:
        final = F.lit(False)
    else:
        final = (micros("ts") + F.lit(delay_us)) < F.lit(int(as_utc(latest).timestamp() * 1_000_000))
    in_r, in_e = F.col("_r").isNotNull(), F.col("_e").isNotNull()
    same = F.col("replay_count").eqNullSafe(F.col("stream_count")) & F.col("_rc").eqNullSafe(F.col("_ec"))
    status = (F.when(in_r & ~in_e & final, F.lit("lost"))
              .when(in_r & ~in_e, F.lit("open"))
              .when(~in_r & in_e, F.lit("extra"))
              .when(~same, F.lit("changed")))
    return (j.withColumn("status", status).filter(F.col("status").isNotNull())
            .select(F.lit(rule).alias("rule"), "host", "ts", "status", "replay_count", "stream_count"))


def stream_vs_replay_gap(spark: SparkSession, root: str, delay: str = "1 minute") -> DataFrame:
    """Alerts the continuous SSH and USB jobs emitted, compared with a full replay.

    What the jobs had read by the time they emitted a window comes from the recorded arrivals:
    the SSH job reads a line with its delivery, the USB job an event when the collector
    receives it. status: 'lost' (the replay alerts, the window was final, the stream did not
    emit it - rows came too late), 'changed' (emitted with another count or breakdown),
    'extra' (emitted, not in the replay), 'open' (no row read so far makes the window final).
    """
    stored = SL.stored_syslog(read_syslog(spark, root))
    read = LT.known_from(read_input(spark, root, "syslog_arrivals"), read_input(spark, root, "syslog_deliveries"), "read_at")
    lines = LT.ssh_rows_known(stored, read)
    counted = LT.seen_by_stream(lines, lines, delay, SSH_DEFAULTS["window"], SSH_DEFAULTS["every"])
    ssh_gap = _gap("ssh", ssh_alerts(stored, run_at=None, **SSH_DEFAULTS), rank_connections(counted.select("run_at", "host", "rhost")),
                   latest_ts(lines), duration_us(delay), True)

    win = read_windows_events(spark, root)
    beats = select_channels(win, latest_ts(win))
    event = ["ts", "log_name", "record_number"]
    received = read_win_arrivals(spark, root).groupBy(*event).agg(F.min("received_at").alias("known_at"))
    events = beats.join(received.where(F.col("known_at").isNotNull()), event)
    counts = (LT.seen_by_stream(usb_events(events), events, delay, "1 minute", "1 minute")
              .groupBy("run_at", F.col("host.name").alias("host")).agg(F.count(F.lit(1)).alias("n")))
    usb_gap = _gap("usb", usb_alerts(beats, run_at=None), rank_usb_hosts(counts), latest_ts(events), duration_us(delay), False)
    return ssh_gap.unionByName(usb_gap)
