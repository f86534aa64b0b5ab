"""Structured Streaming jobs: continuous ingest, windowed SSH/USB rules, stateful availability.

Every job writes through ``foreachBatch`` into the partitioned store, naming each
micro-batch ``<writer>-<epoch>``; a retried epoch rewrites exactly its own partitions,
so output is exactly once. Progress and state live in the checkpoint folder, so a
restarted query resumes without re-emitting or losing rows.

Ranking (top hosts, top addresses) is not allowed inside a streaming plan. The
windowed aggregation runs in append mode, which emits all groups of a window in the
micro-batch where the watermark passes its end; the ranking then runs as a batch job
on exactly those closed windows.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from seclog import schemas as S
from seclog.functions import patterns as P
from seclog.functions.alerts import sudo_alert_id
from seclog.operators import syslog as SL
from seclog.operators.availability import silent_periods, unchecked_alerts
from seclog.operators.ssh import counted_rows, rank_counts
from seclog.operators.sshd_stats import success_after_failures
from seclog.operators.windows import rank_usb_hosts, select_channels
from seclog.session import ship_package
from seclog.sources.store import SIEM_INGEST, SIEM_RULES, write_batch
from seclog.streaming.recent import start_judging

AVAILABLE_NOW = {"availableNow": True}


def writer_name(prefix: str, checkpoint: str) -> str:
    """A stable writer id for one streaming query (its checkpoint names it)."""
    return f"{prefix}-{hashlib.sha1(checkpoint.encode()).hexdigest()[:10]}"


def batch_id(writer: str, epoch: int) -> str:
    return f"{writer}-{epoch:010d}"


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict | None, mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or AVAILABLE_NOW)).start()


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------

def syslog_rows(raw: DataFrame) -> DataFrame:
    """Received lines as the ``syslog`` table stores them."""
    return SL.ingest_rows(raw).filter(F.col("destination") == "syslog").select(*S.INGEST_COLUMNS)


def sudo_siem_rows(raw: DataFrame) -> DataFrame:
    """Sudo lines routed to the security feed, with their parsed fields and a stable id."""
    # Other lines can't have the program name sudo, so their headers need no parsing.
    routed = SL.ingest_rows(raw.filter(F.col("message").contains("sudo")))
    s = SL.sudo_fields(routed.filter(F.col("destination") == "siem"))
    return s.select(
        F.lit("sudo").alias("rule"), sudo_alert_id("host", "ts", "message").alias("alert_id"),
        *S.INGEST_COLUMNS, "user", "tty", "pwd", "sudo_user", "command")


def ingest_batch(raw: DataFrame, store: str, bid: str) -> None:
    """Normalise, drop noise, route and store one batch of received lines.

    The lines are read once for each table. Parsed lines held in memory would take many times
    the size of their files.
    """
    write_batch(syslog_rows(raw), store, "syslog", bid)
    write_batch(sudo_siem_rows(raw), store, SIEM_INGEST, bid)


def ingest_syslog_stream(raw_stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
                         writer: str | None = None) -> StreamingQuery:
    """Continuously ingest syslog lines; stateless, so no row is ever late."""
    wr = writer or writer_name("ingest-syslog", checkpoint)
    return _start(raw_stream, lambda df, epoch: ingest_batch(df, store, batch_id(wr, epoch)), checkpoint, trigger)


def ingest_windows_stream(events_stream: DataFrame, store: str, checkpoint: str, run_at,
                          trigger: dict | None = None, writer: str | None = None) -> StreamingQuery:
    """Continuously store the shipped Windows channels (run_at fixed for the run)."""
    wr = writer or writer_name("ingest-windows", checkpoint)
    beats = select_channels(events_stream, run_at)

    def batch(df, epoch):
        write_batch(df.select(*S.BEATS_COLUMNS), store, "beats", batch_id(wr, epoch))
    return _start(beats, batch, checkpoint, trigger)


# ---------------------------------------------------------------------------
# Windowed rules
# ---------------------------------------------------------------------------

def with_run_time(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``_ets = ts - 1 us``: the event time the windowed rules group and watermark on.

    Runs cover (run - window, run] while Spark windows are [start, end); on ``_ets`` the
    window [run - window, run) holds exactly the rows of the run, its end is the run
    time, and since window ends are whole milliseconds Spark's watermark (milliseconds)
    closes it exactly when a row with ts > run + delay has been read.
    """
    return df.withColumn("_ets", F.timestamp_micros(F.unix_micros(F.col(ts)) - F.lit(1)))


def _run_at(window_col: str = "w") -> F.Column:
    return F.col(f"{window_col}.end")


def ssh_alert_stream(stored_stream: DataFrame, store: str, checkpoint: str, delay: str = "1 minute",
                     window: str = "10 minutes", every: str = "5 minutes", limit: int = 10,
                     max_hosts: int | None = 500, max_sources: int | None = 100, failures_only: bool = False,
                     trigger: dict | None = None, writer: str | None = None) -> StreamingQuery:
    """The SSH rule over sliding event-time windows; a window is final once the watermark
    (latest ts minus ``delay``) passes its end. Rows later than that are not counted."""
    wr = writer or writer_name("ssh-stream", checkpoint)
    rows = with_run_time(counted_rows(stored_stream, failures_only)).withWatermark("_ets", delay)
    counts = rows.groupBy(F.window("_ets", window, every).alias("w"), "host", "rhost").agg(
        F.count(F.lit(1)).alias("n"))

    def batch(df, epoch):
        closed = df.select(_run_at().alias("run_at"), "host", "rhost", "n")
        alerts = rank_counts(closed, limit, max_hosts, max_sources)
        write_batch(alerts, store, SIEM_RULES, batch_id(wr, epoch))
    return _start(counts, batch, checkpoint, trigger)


def usb_alert_stream(beats_stream: DataFrame, store: str, checkpoint: str, delay: str = "1 minute",
                     window: str = "1 minute", max_hosts: int | None = 10, event_ids=P.USB_EVENT_IDS,
                     trigger: dict | None = None, writer: str | None = None) -> StreamingQuery:
    """The USB rule over tumbling event-time windows with ``delay`` of allowed lateness.

    Every beats row advances the watermark, so all rows pass the watermark and the
    aggregate counts only the USB driver events of named hosts.
    """
    wr = writer or writer_name("usb-stream", checkpoint)
    is_usb = (F.col("event_id").isin(*event_ids) & F.col("host.name").isNotNull()).cast("long")
    ev = with_run_time(beats_stream.withColumn("_usb", is_usb)).withWatermark("_ets", delay)
    counts = ev.groupBy(F.window("_ets", window, window).alias("w"),
                        F.col("host.name").alias("host")).agg(F.sum("_usb").alias("n"))

    def batch(df, epoch):
        closed = df.filter(F.col("n") > 0).select(_run_at().alias("run_at"), "host", "n")
        write_batch(rank_usb_hosts(closed, max_hosts), store, SIEM_RULES, batch_id(wr, epoch))
    return _start(counts, batch, checkpoint, trigger)


def failed_login_counts_stream(stored_stream: DataFrame, store: str, checkpoint: str, window: str = "5 minutes",
                               delay: str | None = None, trigger: dict | None = None,
                               writer: str | None = None) -> StreamingQuery:
    """Running failed-record counts per host, window and address (update mode).

    Each micro-batch writes the groups it changed; the latest value of a group is its
    largest count. Without ``delay`` the state keeps every window (no lateness limit).
    """
    wr = writer or writer_name("failed-logins", checkpoint)
    rec = SL.connection_records(stored_stream).filter(F.col("authentication") == "failure")
    if delay:
        rec = rec.withWatermark("ts", delay)
    counts = rec.groupBy("host", F.window("ts", window).alias("w"), "rhost").agg(F.count(F.lit(1)).alias("n"))

    def batch(df, epoch):
        out = df.select("host", F.col("w.start").alias("window_start"), "rhost", F.col("n").alias("count"),
                        F.col("w.start").alias("ts"))
        write_batch(out, store, "failed_login_counts", batch_id(wr, epoch))
    return _start(counts, batch, checkpoint, trigger, mode="update")


FAILED_COUNT_ROWS = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("rhost", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])


def failed_login_counts(stored_counts: DataFrame) -> DataFrame:
    """Current counts from the stored updates: the latest (largest) count per group."""
    latest = stored_counts.groupBy("host", "window_start", "rhost").agg(F.max("count").alias("n"))
    return latest.groupBy("host", "window_start").agg(
        F.sum("n").cast("long").alias("failures"), F.count(F.lit(1)).alias("sources"))


# ---------------------------------------------------------------------------
# Rules that wait for what follows an event
# ---------------------------------------------------------------------------

BREAK_INS = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("host", T.StringType()), T.StructField("rhost", T.StringType()),
    T.StructField("user", T.StringType()), T.StructField("failures", T.LongType()),
])


def break_in_stream(stored_stream: DataFrame, store: str, checkpoint: str, limit: int = 10, window: str = "10 minutes",
                    delay: str = "1 minute", trigger: dict | None = None, writer: str | None = None) -> StreamingQuery:
    """Accepted logins from an address that had just failed ``limit`` times or more, as they happen.

    Appends the rows of ``success_after_failures`` to the ``break_ins`` table. Failures count in
    whatever order they arrive, until any stored row is ``delay`` later than the login.
    """
    wr = writer or writer_name("break-ins", checkpoint)
    return start_judging(
        stored_stream, lambda df: SL.connection_records(df).select("ts", "host", "rhost", "user", "authentication"),
        lambda records: success_after_failures(records, limit, window),
        lambda df, epoch: write_batch(df, store, "break_ins", batch_id(wr, epoch)), checkpoint, delay, window, trigger or AVAILABLE_NOW)


def unchecked_services_stream(probes_stream: DataFrame, store: str, checkpoint: str, silence: str = "10 minutes",
                              delay: str = "1 minute", trigger: dict | None = None, writer: str | None = None) -> StreamingQuery:
    """One alert in ``siem`` for each time that a service goes without a check for longer than ``silence``.

    Checks of other services move time on, so the alert does not wait for the service's next one.
    """
    wr = writer or writer_name("unchecked-services", checkpoint)
    return start_judging(
        probes_stream, lambda df: df.filter(F.col("is_up").isNotNull()).select("ts", "host", "port"),
        lambda checks: unchecked_alerts(silent_periods(checks, silence)),
        lambda df, epoch: write_batch(df, store, SIEM_RULES, batch_id(wr, epoch)), checkpoint, delay, silence, trigger or AVAILABLE_NOW)


# ---------------------------------------------------------------------------
# Stateful availability
# ---------------------------------------------------------------------------

CHANGE_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()), T.StructField("host", T.StringType()),
    T.StructField("port", T.IntegerType()), T.StructField("probe_id", T.LongType()),
    T.StructField("ts_us", T.LongType()), T.StructField("message", T.StringType()),
    T.StructField("resolved", T.BooleanType()), T.StructField("resolved_us", T.LongType()),
    T.StructField("change", T.StringType()),
])
SERVICE_STATE = T.StructType([
    T.StructField("last_ts", T.LongType()), T.StructField("last_pid", T.LongType()),
    T.StructField("open_id", T.StringType()), T.StructField("open_pid", T.LongType()),
    T.StructField("open_ts", T.LongType()),
])


def _incident_id(host: str, port: int, probe_id: int, ts_us: int) -> str:
    text = f"availability|{host}|{port}|{probe_id}|{ts_us}"
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def advance_service(key, batches, state: GroupState):
    """Apply one micro-batch of a service's checks, in (ts, probe_id) order, to its state.

    State: the last check applied and the open incident, if any. Only checks later than
    the last applied one count, so repeats and stragglers change nothing.
    """
    host, port = key[0], int(key[1])
    if state.exists:
        last_ts, last_pid, open_id, open_pid, open_ts = state.get
    else:
        last_ts = last_pid = open_id = open_pid = open_ts = None
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    pdf = pd.concat(parts, ignore_index=True).sort_values(["ts_us", "probe_id"], kind="mergesort")
    if last_ts is not None:
        later = (pdf["ts_us"] > last_ts) | ((pdf["ts_us"] == last_ts) & (pdf["probe_id"] > last_pid))
        pdf = pdf[later]
    pdf = pdf.drop_duplicates(["ts_us", "probe_id"])
    out = []
    for ts_us, pid, up in zip(pdf["ts_us"].tolist(), pdf["probe_id"].tolist(), pdf["is_up"].tolist()):
        if not up and open_id is None:
            open_id, open_pid, open_ts = _incident_id(host, port, pid, ts_us), pid, ts_us
            out.append((open_id, host, port, pid, ts_us, P.DOWN_MESSAGE, False, None, "open"))
        elif up and open_id is not None:
            out.append((open_id, host, port, open_pid, open_ts, P.DOWN_MESSAGE, True, ts_us, "resolve"))
            open_id = open_pid = open_ts = None
        last_ts, last_pid = ts_us, pid
    state.update((last_ts, last_pid, open_id, open_pid, open_ts))
    yield pd.DataFrame(out, columns=[f.name for f in CHANGE_SCHEMA.fields])


def availability_changes(probes_stream: DataFrame) -> DataFrame:
    """Incident openings and resolutions from a stream of checks (keyed state per service)."""
    ship_package(probes_stream.sparkSession)
    inp = probes_stream.filter(F.col("is_up").isNotNull()).select(
        "host", "port", "probe_id", "is_up", F.unix_micros("ts").alias("ts_us"))
    return inp.groupBy("host", "port").applyInPandasWithState(
        advance_service, CHANGE_SCHEMA, SERVICE_STATE, "append", "NoTimeout")


def change_rows(changes: DataFrame) -> DataFrame:
    return changes.select(
        "alert_id", "host", "port", "probe_id", F.timestamp_micros("ts_us").alias("ts"), "message", "resolved",
        F.timestamp_micros("resolved_us").alias("resolved_time"), "change", F.lit("availability").alias("rule"))


def availability_stream(probes_stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
                        writer: str | None = None) -> StreamingQuery:
    """Stateful availability rule; appends each opening and resolution to ``siem``."""
    wr = writer or writer_name("availability-stream", checkpoint)

    def batch(df, epoch):
        write_batch(change_rows(df), store, SIEM_RULES, batch_id(wr, epoch))
    return _start(availability_changes(probes_stream), batch, checkpoint, trigger)
