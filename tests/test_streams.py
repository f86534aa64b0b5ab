"""Streams equal their batch definitions over several micro-batches, across a restart."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators import availability as AV
from seclog.operators import syslog as SL
from seclog.operators.ssh import SSH_DEFAULTS, ssh_alerts
from seclog.sources.tables import read_table, stream_input
from seclog.streaming import jobs
from seclog.streaming.runs import read_alerts, read_ingest
from tests.compare import same_rows, spark_rows
from tests.helpers import raw_lines
from tests.test_normalize import GOLDEN


def stage(df, folder, parts, order="ts"):
    """Write ``df`` as ``parts`` files in ``order`` (one file per micro-batch), oldest first."""
    rows = df.withColumn("_k", F.ntile(parts).over(__import__("pyspark").sql.Window.orderBy(order)))
    for k in range(1, parts + 1):
        rows.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def same(a, b):
    ca, ra = spark_rows(a)
    _, rb = spark_rows(b.select(*ca))
    return same_rows(ra, rb)


def test_ingest_stream_restart_and_retry(spark, data_dir, scratch):
    raw = spark.read.schema(S.RAW_SYSLOG).parquet(f"{data_dir}/sf0.001/raw_syslog.parquet")
    src, store, ck = f"{scratch}/src", f"{scratch}/store", f"{scratch}/ck"
    first, second = raw.filter(F.col("ts") < "2026-03-05"), raw.filter(~(F.col("ts") < "2026-03-05"))
    stage(first, src, 3)
    jobs.ingest_syslog_stream(stream_input(spark, src, S.RAW_SYSLOG, max_files=1), store, ck).awaitTermination()
    stage(second, src, 2)
    jobs.ingest_syslog_stream(stream_input(spark, src, S.RAW_SYSLOG, max_files=1), store, ck).awaitTermination()
    expect = SL.ingest_rows(raw).select(*S.INGEST_COLUMNS)
    assert same(read_ingest(spark, store), expect)
    batches = read_table(spark, store, "syslog", S.INGEST_ROWS).select("batch_id").distinct().count()
    assert batches >= 5
    # A retried micro-batch rewrites its own partitions instead of adding rows.
    jobs.ingest_batch(first, store, "retry-check")
    jobs.ingest_batch(first, store, "retry-check")
    n = read_table(spark, store, "syslog", S.INGEST_ROWS).filter(F.col("batch_id") == "retry-check").count()
    assert n == SL.ingest_rows(first).filter(F.col("destination") == "syslog").count()


def test_ssh_stream_equals_replay_of_closed_windows(spark, data_dir, scratch):
    raw = spark.read.schema(S.RAW_SYSLOG).parquet(f"{data_dir}/sf0.001/raw_syslog.parquet")
    src, store, ck = f"{scratch}/src", f"{scratch}/store", f"{scratch}/ck"
    stage(raw, src, 4)
    stored = SL.stored_syslog(stream_input(spark, src, S.RAW_SYSLOG, max_files=1))
    jobs.ssh_alert_stream(stored, store, ck).awaitTermination()
    # Restart with the same checkpoint and nothing new: nothing is emitted twice.
    stored = SL.stored_syslog(stream_input(spark, src, S.RAW_SYSLOG, max_files=1))
    jobs.ssh_alert_stream(stored, store, ck).awaitTermination()
    got = read_alerts(spark, store, "ssh", S.SSH_ALERT_COLUMNS)
    batch_rows = SL.stored_syslog(raw)
    latest = batch_rows.agg(F.max("ts")).first()[0]
    expect = ssh_alerts(batch_rows, run_at=None, **SSH_DEFAULTS).filter(
        F.unix_micros("ts") + F.lit(60_000_000) < F.unix_micros(F.lit(latest)))
    assert got.count() == got.select("alert_id").distinct().count()
    assert same(got, expect)


def test_availability_stream_out_of_order_with_copies(spark, data_dir, scratch):
    probes = spark.read.schema(S.PROBES).parquet(f"{data_dir}/sf0.01/probes.parquet")
    src, store, ck = f"{scratch}/src", f"{scratch}/store", f"{scratch}/ck"
    stage(probes, src, 3)
    jobs.availability_stream(stream_input(spark, src, S.PROBES, max_files=1), store, ck).awaitTermination()
    # A delivery of old copies after a restart changes nothing.
    probes.limit(200).coalesce(1).write.mode("append").parquet(src)
    jobs.availability_stream(stream_input(spark, src, S.PROBES, max_files=1), store, ck).awaitTermination()
    got = read_alerts(spark, store, "availability", S.INCIDENT_COLUMNS + ["change"])
    hist = AV.incident_history(probes)
    expect = (hist.withColumns({"resolved": F.lit(False), "resolved_time": F.lit(None).cast("timestamp"),
                                "change": F.lit("open")})
              .unionByName(hist.filter("resolved").withColumn("change", F.lit("resolve"))))
    assert same(got, expect)


def test_failed_login_counts_stream_exact_after_restart(spark, data_dir, scratch):
    raw = spark.read.schema(S.RAW_SYSLOG).parquet(f"{data_dir}/sf0.001/raw_syslog.parquet")
    src, store, ck = f"{scratch}/src", f"{scratch}/store", f"{scratch}/ck"
    stage(raw, src, 2, order="message")
    jobs.failed_login_counts_stream(SL.stored_syslog(stream_input(spark, src, S.RAW_SYSLOG, max_files=1)),
                                    store, ck).awaitTermination()
    stage(raw.limit(300), src, 1)
    jobs.failed_login_counts_stream(SL.stored_syslog(stream_input(spark, src, S.RAW_SYSLOG, max_files=1)),
                                    store, ck).awaitTermination()
    got = jobs.failed_login_counts(read_table(spark, store, "failed_login_counts", jobs.FAILED_COUNT_ROWS))
    all_raw = raw.unionByName(raw.limit(300))
    rec = SL.connection_records(SL.stored_syslog(all_raw)).filter(F.col("authentication") == "failure")
    m = F.unix_micros("ts")
    expect = rec.groupBy("host", F.timestamp_micros(m - F.pmod(m, F.lit(300_000_000))).alias("window_start")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("rhost").alias("sources"))
    assert same(got, expect)


def test_late_usb_row_is_not_counted_by_the_stream(spark, scratch):
    """A row older than the watermark does not alert in the stream; the replay sees it.

    Spark drops input rows against the watermark of the batch before, so the late row
    arrives two micro-batches after the one that moved the watermark.
    """
    from seclog.operators.windows import usb_alerts
    from tests.helpers import at, win_rows
    src, store, ck = f"{scratch}/src", f"{scratch}/store", f"{scratch}/ck"
    files = [[(at(minutes=1, seconds=5), 2003, "PC1"), (at(minutes=30), 4624, "PC2")],
             [(at(minutes=31), 4624, "PC4")],
             [(at(minutes=5, seconds=5), 2003, "PC3")]]
    for rows in files:
        win_rows(spark, rows).coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)
    jobs.usb_alert_stream(stream_input(spark, src, S.WIN_EVENTS, max_files=1), store, ck).awaitTermination()
    got = {r["host"] for r in read_alerts(spark, store, "usb", S.USB_ALERT_COLUMNS).collect()}
    assert got == {"PC1"}
    replay = {r["host"] for r in usb_alerts(spark.read.parquet(src), run_at=None).collect()}
    assert replay == {"PC1", "PC3"}


def test_usb_and_windows_ingest_streams_resume(spark, data_dir, scratch):
    from seclog.operators.windows import select_channels, usb_alerts
    win = spark.read.schema(S.WIN_EVENTS).parquet(f"{data_dir}/sf0.01/win_events.parquet")
    run_at = win.agg(F.max("ts")).first()[0]
    src = f"{scratch}/src"
    first, second = win.filter(F.col("ts") < "2026-03-05"), win.filter(~(F.col("ts") < "2026-03-05"))
    stage(first, src, 2)
    for _ in range(2):
        jobs.ingest_windows_stream(stream_input(spark, src, S.WIN_EVENTS, 1), f"{scratch}/store", f"{scratch}/ck1",
                                   run_at).awaitTermination()
        jobs.usb_alert_stream(select_channels(stream_input(spark, src, S.WIN_EVENTS, 1), run_at), f"{scratch}/store",
                              f"{scratch}/ck2").awaitTermination()
        if second is not None:
            stage(second, src, 2)
            second = None
    beats = read_table(spark, f"{scratch}/store", "beats", S.WIN_EVENTS).select(*S.BEATS_COLUMNS)
    assert same(beats, select_channels(win, run_at).select(*S.BEATS_COLUMNS))
    got = read_alerts(spark, f"{scratch}/store", "usb", S.USB_ALERT_COLUMNS)
    b = select_channels(win, run_at)
    latest = b.agg(F.max("ts")).first()[0]
    expect = usb_alerts(b, run_at=None).filter(F.unix_micros("ts") + F.lit(60_000_000) < F.unix_micros(F.lit(latest)))
    assert got.count() == got.select("alert_id").distinct().count()
    assert same(got, expect)


def test_gap_statuses(spark):
    from seclog.streaming.runs import _gap
    from tests.helpers import at
    cols = "host string, ts timestamp, count bigint, connections array<struct<rhost:string,count:bigint>>"
    replay = spark.createDataFrame([("h1", at(minutes=10), 10, [("a", 10)]), ("h2", at(minutes=10), 12, [("a", 12)]),
                                    ("h3", at(minutes=10), 11, [("a", 11)]), ("h4", at(hours=5), 10, [("a", 10)])],
                                   cols)
    emitted = spark.createDataFrame([("h1", at(minutes=10), 10, [("a", 10)]), ("h2", at(minutes=10), 11, [("a", 11)]),
                                     ("h5", at(minutes=15), 10, [("a", 10)])], cols)
    got = {r["host"]: r["status"] for r in _gap("ssh", replay, emitted, at(hours=5, minutes=0, seconds=30),
                                                60_000_000, True).collect()}
    assert got == {"h2": "changed", "h3": "lost", "h4": "open", "h5": "extra"}


def test_rows_that_arrive_late_lose_and_change_alerts(spark, scratch):
    """Log lines, events and arrival times are made up for the test."""
    from seclog.functions import patterns as P
    from seclog.streaming.runs import stream_vs_replay_gap
    from tests.helpers import at, raw_lines, win_rows

    def lines(host, n, minute):
        return [(f"<38>Jan  1 00:00:01 {host} sshd[7]: Failed password for root from 10.0.0.9 port 4022 ssh2",
                 at(minutes=minute, seconds=i + 1), f"192.0.2.{len(host)}") for i in range(n)]

    late = {at(minutes=1, seconds=1)}
    sent = lines("a", 10, 1) + lines("bb", 11, 1) + lines("ccc", 12, 2) + lines("dddd", 10, 30)
    usb = P.USB_EVENT_IDS[0]
    events = [(at(minutes=1, seconds=30), usb, "pc1"), (at(minutes=20), usb, "pc2"), (at(minutes=30), usb, "pc3")]
    tables = {
        "raw_syslog": raw_lines(spark, sent), "win_events": win_rows(spark, events),
        "syslog_arrivals": spark.createDataFrame([(ts, ip, 3 if ts in late else 1 if ts < at(minutes=30) else 2) for _, ts, ip in sent], S.SYSLOG_ARRIVALS),
        "syslog_deliveries": spark.createDataFrame([(k, at(minutes=m), at(minutes=m), 1) for k, m in ((1, 3), (2, 31), (3, 60))], S.SYSLOG_DELIVERIES),
        "win_arrivals": spark.createDataFrame([(ts, "Microsoft-Windows-DriverFrameworks-UserMode/Operational", k, at(hours=3) if k == 0 else ts)
                                               for k, (ts, _, _) in enumerate(events)], S.WIN_ARRIVALS)}
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    got = {(r["rule"], r["host"], r["status"], r["replay_count"], r["stream_count"]) for r in stream_vs_replay_gap(spark, scratch).collect()}
    assert got == {("ssh", "a", "lost", 10, None), ("ssh", "bb", "changed", 11, 10), ("ssh", "dddd", "open", 10, None),
                   ("usb", "pc1", "lost", None, None), ("usb", "pc3", "open", None, None)}


def test_text_files_are_ingested_once_across_a_restart(spark, scratch):
    from seclog.sources.tables import read_syslog_lines

    head = "<38>Mar  4 10:00:00 web1 "
    lines = [f"{head}sshd[{k}]: Accepted password for root from 192.0.2.7 port 22 ssh2" for k in range(3)]
    lines += [f"{head}sudo:   bob : TTY=pts/0 ; PWD=/ ; USER=root ; COMMAND=/bin/ls", "", "no header", f"{head}sshd[1]: repeated", f"{head}sshd[1]: repeated", " padded \t"]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for part, end in enumerate(["\n", "\r\n", "\r"]):
        with open(f"{landing}/{part}.log", "w", newline="") as f:
            f.writelines(line + end for line in lines[part::3])
        # Each run stops after what has landed so far; the next one goes on from its checkpoint.
        stream = read_syslog_lines(spark, landing, stream=True, max_files=1)
        jobs.ingest_syslog_stream(stream, f"{scratch}/store", f"{scratch}/checkpoint").awaitTermination()
    raw = spark.createDataFrame([(None, "syslog", None, line) for line in lines], S.RAW_SYSLOG)
    columns = [c for c in S.INGEST_COLUMNS if c not in ("ts", "event_date")]
    expected = SL.ingest_rows(raw).select(*columns).collect()
    stored = read_ingest(spark, f"{scratch}/store")
    assert sorted(map(str, stored.select(*columns).collect())) == sorted(map(str, expected)) and len(expected) > 9
    assert stored.where("ts IS NULL OR event_date != to_date(ts)").isEmpty()


def test_ingest_stream_holds_no_parsed_lines_in_memory(spark, scratch, monkeypatch):
    lines = raw_lines(spark, GOLDEN)
    lines.write.parquet(f"{scratch}/src")

    def persist(*_):
        raise AssertionError("parsed lines are many times larger than their files")

    monkeypatch.setattr(type(lines), "persist", persist)
    stream = stream_input(spark, f"{scratch}/src", S.RAW_SYSLOG)
    jobs.ingest_syslog_stream(stream, f"{scratch}/store", f"{scratch}/checkpoint").awaitTermination()
    assert same(read_ingest(spark, f"{scratch}/store"), SL.ingest_rows(lines).select(*S.INGEST_COLUMNS))
