"""Stored alerts after late rows equal a replay over all rows, however the rows are taken in."""

from __future__ import annotations

from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators import syslog as SL
from seclog.operators.ssh import ssh_alerts
from seclog.operators.windows import record_gaps, usb_alerts
from seclog.plans import jobs
from seclog.plans.repair import repair_alerts_job
from seclog.sources import store as ST
from seclog.sources.tables import read_table
from tests.compare import same_rows, spark_rows
from tests.helpers import at, raw_lines, win_rows

COLUMNS = ["rule", "ts", "host", "message", "count", "connections"]


def alerts(spark, store):
    return read_table(spark, store, "siem", S.SIEM).filter(F.col("rule").isin("ssh", "usb"))


def replayed(spark, store):
    lines = SL.parse_header(read_table(spark, store, "syslog", S.INGEST_ROWS).select("ts", "sender_ip", "message", F.lit("syslog").alias("type")))
    return ssh_alerts(lines).unionByName(usb_alerts(read_table(spark, store, "beats", S.WIN_EVENTS)), allowMissingColumns=True)


def failures(spark, host, first_minute, n):
    """Made-up failed logins, one every second."""
    return raw_lines(spark, [(f"<38>Mar  1 10:00:00 {host} sshd[7]: Failed password for root from 198.51.100.7 port 22 ssh2", at(minutes=first_minute, seconds=k)) for k in range(n)])


def test_repair_in_lots_equals_a_replay(spark, scratch):
    jobs.ingest_syslog_job(failures(spark, "a", 3, 12).union(failures(spark, "b", 1441, 15)), scratch, "first")
    ST.write_batch(win_rows(spark, [(at(minutes=4, seconds=5), 2003, "pc")]).withColumn("event_date", F.to_date("ts")), scratch, "beats", "first")
    ST.append_alerts(replayed(spark, scratch), scratch, "scheduled")
    # An alert that no row supports, and one of another rule that must stay.
    wrong = alerts(spark, scratch).filter("rule = 'usb'").limit(1).select("rule", "message", "ts", F.lit("gone").alias("host"), F.lit("x").alias("alert_id"))
    ST.write_batch(wrong.unionByName(wrong.withColumn("rule", F.lit("availability"))), scratch, ST.SIEM_RULES, "wrong")
    no_lines, no_events = (spark.createDataFrame([], "ts timestamp, known_at timestamp") for _ in range(2))

    late = failures(spark, "a", 4, 5).union(failures(spark, "c", 1434, 11))
    jobs.ingest_syslog_job(late, scratch, "late-lines")
    repair_alerts_job(spark, scratch, late.select("ts", F.lit(None).cast("timestamp").alias("known_at")), no_events, "repair-1")
    change = {(r["host"], r["ts"].day, r["change"]) for r in alerts(spark, scratch).filter("rule = 'ssh'").collect()}
    assert {("a", 1, "changed"), ("c", 1, "added"), ("c", 2, "added"), ("b", 2, None)} <= change

    event = win_rows(spark, [(at(minutes=4, seconds=9), 2003, "other")])
    ST.write_batch(event.withColumn("event_date", F.to_date("ts")), scratch, "beats", "late-event")
    times = event.select("ts", F.lit(at(minutes=9)).alias("known_at"))
    repair_alerts_job(spark, scratch, no_lines, times, "repair-2")
    columns, expected = spark_rows(replayed(spark, scratch).select(*COLUMNS))
    assert same_rows(spark_rows(alerts(spark, scratch).select(*columns))[1], expected)
    assert read_table(spark, scratch, "siem", S.SIEM).filter("rule = 'availability'").count() == 1

    files = ST.replaced_batches(spark, scratch, ST.SIEM_RULES).count()
    repair_alerts_job(spark, scratch, late.select("ts", F.lit(None).cast("timestamp").alias("known_at")), times, "repair-3")
    assert ST.replaced_batches(spark, scratch, ST.SIEM_RULES).count() == files
    assert same_rows(spark_rows(alerts(spark, scratch).select(*columns))[1], expected)


def test_missing_records_across_stretches(spark):
    numbers = [1, 2, 2, 5, 9, 10, 11, 30, 31, 33]
    events = win_rows(spark, [(at(minutes=k), 1, "PC" if k % 2 else "pc", "System", n) for k, n in enumerate(numbers)] + [(at(), 1, None, "System", 3)])
    for span in (1, 4, 10, 1000):
        found = record_gaps(events, span).orderBy("first_missing").select("host", "first_missing", "last_missing", "missing", "before_ts", "after_ts").collect()
        assert [tuple(r)[:4] for r in found] == [("pc", 3, 4, 2), ("pc", 6, 8, 3), ("pc", 12, 29, 18), ("pc", 32, 32, 1)]
        assert found[0]["before_ts"] == at(minutes=2).replace(tzinfo=None) and found[0]["after_ts"] == at(minutes=3).replace(tzinfo=None)
