"""Stored outputs: partitioned layout, reruns that add nothing, replaced date ranges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators import feed
from seclog.operators import syslog as SL
from seclog.plans import jobs
from seclog.plans import queries as Q
from seclog.sources.tables import read_table
from seclog.streaming.runs import read_ingest
from tests.helpers import T0, raw_lines
from tests.test_normalize import GOLDEN

UTC = dt.timezone.utc


def raw(spark, data_dir, scale="sf0.001"):
    return spark.read.schema(S.RAW_SYSLOG).parquet(f"{data_dir}/{scale}/raw_syslog.parquet")


def test_ingest_job_layout_and_rerun(spark, data_dir, scratch):
    r = raw(spark, data_dir)
    jobs.ingest_syslog_job(r, scratch, "ingest-1")
    days = sorted(d for d in os.listdir(f"{scratch}/syslog") if d.startswith("event_date="))
    assert days and all(os.listdir(f"{scratch}/syslog/{d}") == ["batch_id=ingest-1"] for d in days)
    n = read_table(spark, scratch, "syslog", S.INGEST_ROWS).count()
    jobs.ingest_syslog_job(r, scratch, "ingest-1")
    assert read_table(spark, scratch, "syslog", S.INGEST_ROWS).count() == n
    sudo = read_table(spark, scratch, "siem", S.SIEM)
    assert sudo.filter(F.col("source") == "ingest").count() == SL.sudo_rows(r).count()


def test_reprocess_replaces_exactly_the_range(spark, data_dir, scratch):
    r = raw(spark, data_dir)
    jobs.ingest_syslog_job(r.filter(F.col("ts") < "2026-03-06"), scratch, "ingest-a")
    jobs.ingest_syslog_job(r, scratch, "ingest-b")  # overlapping delivery: days before 03-06 are doubled
    first, last = dt.date(2026, 3, 3), dt.date(2026, 3, 4)
    for _ in range(2):
        jobs.reprocess_syslog_range_job(r, scratch, first, last, "reprocess-1")
    t = read_table(spark, scratch, "syslog", S.INGEST_ROWS)
    per_day = {row["event_date"]: row["count"] for row in t.groupBy("event_date").count().collect()}
    once = {row["event_date"]: row["count"] for row in
            SL.ingest_rows(r).filter(F.col("destination") == "syslog").groupBy("event_date").count().collect()}
    for day, c in once.items():
        if first <= day <= last:
            assert per_day[day] == c
        elif day < dt.date(2026, 3, 6):
            assert per_day[day] == 2 * c
        else:
            assert per_day[day] == c
    expect = Q.reprocess_syslog_range(spark, f"{data_dir}/sf0.001", first, last)
    assert t.filter(F.col("event_date").between(first, last)).count() == \
        expect.filter(F.col("destination") == "syslog").count()


def test_ssh_job_appends_once(spark, data_dir, scratch):
    r = raw(spark, data_dir, "sf0.01")
    jobs.ingest_syslog_job(r, scratch, "ingest-1")
    replay = Q.ssh_alerts_replay(spark, f"{data_dir}/sf0.01")
    busiest = replay.groupBy("ts").count().orderBy(F.col("count").desc()).first()["ts"]
    first = jobs.ssh_alerts_job(spark, scratch, busiest, "ssh-run-1").count()
    assert first == replay.filter(F.col("ts") == busiest).count() > 0
    again = jobs.ssh_alerts_job(spark, scratch, busiest, "ssh-run-2").count()
    assert again == 0
    stored = read_table(spark, scratch, "siem", S.SIEM).filter(F.col("rule") == "ssh")
    assert stored.count() == first
    assert not os.path.exists(f"{scratch}/siem/source=rules/event_date=1970-01-01")
    quiet = dt.datetime(2020, 1, 1, tzinfo=UTC)
    assert jobs.ssh_alerts_job(spark, scratch, quiet, "ssh-run-3").count() == 0
    assert "batch_id=ssh-run-3" not in str(list(os.walk(f"{scratch}/siem")))


def test_availability_round_keeps_versions_and_reruns_clean(spark, scratch):
    from tests.helpers import T0, at, empty_history, probe_rows
    # Made-up services: a:80 has an incident open from before; b:80 goes down, then up.
    history = spark.createDataFrame([
        ("old-a", "availability", at(minutes=-30), "a", "Host is unreachable.", None, None, 80, False, None, 1,
         None, None, None, None, None)], empty_history(spark).schema)
    probes = probe_rows(spark, [(at(seconds=5), 10, "b", 80, False), (at(seconds=10), 11, "a", 80, True),
                                (at(minutes=1, seconds=5), 12, "b", 80, True)])
    for _ in range(2):
        after = {x["alert_id"]: x for x in jobs.availability_round_job(spark, scratch, probes, T0, history).collect()}
    assert after["old-a"]["resolved"] is True and after["old-a"]["resolved_time"] == at(seconds=10).replace(tzinfo=None)
    new_b = [k for k in after if k != "old-a"]
    assert len(new_b) == 1 and after[new_b[0]]["resolved"] is False
    stored = read_table(spark, scratch, "siem", S.SIEM)
    assert stored.count() == 2 and stored.select("batch_id").distinct().count() == 1
    jobs.availability_round_job(spark, scratch, probes, at(minutes=1), history)
    versions = jobs.stored_feed(spark, scratch, history).filter(F.col("alert_id") == new_b[0])
    assert sorted(v["resolved"] for v in versions.collect()) == [False, True]
    assert feed.latest_view(versions).collect()[0]["resolved"] is True
    old = jobs.stored_feed(spark, scratch, history).filter(F.col("alert_id") == "old-a")
    assert sorted(v["resolved"] for v in old.collect()) == [False, True]


def test_idempotent_feed_write(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    history = spark.read.schema(S.ALERT_HISTORY).parquet(f"{root}/alert_history.parquet")
    new_rows = Q.security_feed(spark, root)
    first = jobs.write_alerts_idempotent_job(spark, new_rows, scratch, "feed-1", history).count()
    assert first == Q.write_alerts_idempotent(spark, root).count()
    assert jobs.write_alerts_idempotent_job(spark, new_rows, scratch, "feed-2", history).count() == 0
    assert read_table(spark, scratch, "siem", S.SIEM).count() == first
    assert "batch_id=feed-2" not in str(list(os.walk(scratch)))


def test_run_all_rules_one_write_per_tick(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    jobs.ingest_syslog_job(raw(spark, data_dir, "sf0.01"), scratch, "ingest-1")
    win = spark.read.schema(S.WIN_EVENTS).parquet(f"{root}/win_events.parquet")
    jobs.ingest_windows_job(win, scratch, "beats-1", win.agg(F.max("ts")).first()[0])
    probes = spark.read.schema(S.PROBES).parquet(f"{root}/probes.parquet")
    tick = dt.datetime(2026, 3, 4, 12, 0, tzinfo=UTC)
    rows = jobs.run_all_rules_job(spark, scratch, probes, tick).count()
    again = jobs.run_all_rules_job(spark, scratch, probes, tick).count()
    assert rows == again
    stored = read_table(spark, scratch, "siem", S.SIEM).filter(F.col("source") == "rules")
    assert stored.count() == rows and stored.select("batch_id").distinct().count() <= 1
    assert rows == Q.run_all_rules_at(spark, root, run_at=tick).count()


def test_export_writes_one_line_per_alert(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    latest = Q.incident_latest_view(spark, root)
    jobs.export_alerts_json_job(latest, f"{scratch}/json")
    assert spark.read.text(f"{scratch}/json").count() == latest.count()


def test_usb_jobs_append_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    win = spark.read.schema(S.WIN_EVENTS).parquet(f"{root}/win_events.parquet")
    latest = win.agg(F.max("ts")).first()[0]
    jobs.ingest_windows_job(win, scratch, "beats-1", latest)
    jobs.ingest_windows_job(win, scratch, "beats-1", latest)
    assert read_table(spark, scratch, "beats", S.WIN_EVENTS).count() == Q.ingest_windows_events(spark, root).count()
    replay = Q.usb_alerts_replay(spark, root)
    tick = replay.groupBy("ts").count().orderBy(F.col("count").desc()).first()["ts"]
    n = jobs.usb_alerts_job(spark, scratch, tick, "usb-run-1").count()
    assert n == replay.filter(F.col("ts") == tick).count() > 0
    assert jobs.usb_alerts_job(spark, scratch, tick, "usb-run-2").count() == 0
    rest = jobs.usb_replay_job(spark, scratch, "usb-replay-1").count()
    assert rest == replay.count() - n
    assert jobs.usb_replay_job(spark, scratch, "usb-replay-2").count() == 0


def test_ssh_replay_job_appends_once(spark, data_dir, scratch):
    jobs.ingest_syslog_job(raw(spark, data_dir), scratch, "ingest-1")
    n = jobs.ssh_replay_job(spark, scratch, "ssh-replay-1").count()
    assert n == Q.ssh_alerts_replay(spark, f"{data_dir}/sf0.001").count()
    assert jobs.ssh_replay_job(spark, scratch, "ssh-replay-2").count() == 0


def test_feed_and_side_tables_are_stored_by_day(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    fd = Q.security_feed(spark, root)
    jobs.security_feed_job(fd, scratch, "feed-1")
    jobs.security_feed_job(fd, scratch, "feed-1")
    stored = read_table(spark, scratch, "siem", S.SIEM)
    assert stored.count() == fd.count()
    assert os.listdir(f"{scratch}/siem/source=rules")[0].startswith("event_date=")
    noise = Q.noise_sink(spark, root)
    jobs.side_table_job(noise, scratch, "noise", "noise-1")
    back = read_table(spark, scratch, "noise", noise.schema)
    assert back.count() == noise.count()
    quarantine = Q.raw_input_validation(spark, root)
    jobs.side_table_job(quarantine, scratch, "quarantine", "q-1")
    assert read_table(spark, scratch, "quarantine", quarantine.schema).count() == quarantine.count()


def test_compaction_keeps_rows_and_leaves_one_batch(spark, data_dir, scratch):
    from seclog.sources.store import compact_days
    r = raw(spark, data_dir)
    for i in range(3):
        jobs.ingest_syslog_job(r.filter(F.pmod(F.unix_micros("ts"), F.lit(3)) == i), scratch, f"micro-{i}")
    before = sorted(map(tuple, read_table(spark, scratch, "syslog", S.INGEST_ROWS).drop("batch_id").collect()))
    day = dt.date(2026, 3, 4)
    compact_days(spark, scratch, "syslog", S.INGEST_ROWS, [day], "compacted-1")
    after = read_table(spark, scratch, "syslog", S.INGEST_ROWS)
    assert sorted(map(tuple, after.drop("batch_id").collect())) == before
    def files(day):
        return after.filter(F.col("event_date") == F.lit(day)).select("batch_id", F.input_file_name()).distinct().collect()

    assert [r["batch_id"].split("~")[0] for r in files("2026-03-04")] == ["compacted-1"]
    assert len({r["batch_id"] for r in files("2026-03-05")}) == 3
    compact_days(spark, scratch, "syslog", S.INGEST_ROWS, [day], "compacted-2")
    assert read_table(spark, scratch, "syslog", S.INGEST_ROWS).filter(F.col("batch_id").startswith("compacted-2")).isEmpty()


@pytest.mark.parametrize("step", ["write", "switch", "none"])
def test_stopped_compaction_loses_and_repeats_no_row(spark, scratch, monkeypatch, step):
    from seclog.sources import store

    days = [dt.date(2026, 3, 4), dt.date(2026, 3, 5)]
    batches = [spark.createDataFrame([(dt.datetime(2026, 3, d, k, tzinfo=UTC), f"h{k}", None) for d in (4, 5)], "ts timestamp, host string, message string")
               for k in range(4)]
    for k, rows in enumerate(batches):
        store.write_batch(rows, scratch, store.SIEM_RULES, f"run-{k}")

    def stored():
        return sorted(map(str, read_table(spark, scratch, "siem", S.SIEM).select("ts", "host", "message", "event_date").collect()))

    def stop(*args):
        raise RuntimeError("stopped")

    before = stored()
    if step == "write":  # the new files of the first day are there, those of the second are not
        first = read_table(spark, scratch, store.SIEM_RULES, S.SIEM).filter(F.col("event_date") == F.lit(days[0]))
        first.withColumn("batch_id", F.lit("c~1")).write.mode("append").partitionBy("event_date", "batch_id").parquet(f"{scratch}/{store.SIEM_RULES}")
    if step == "switch":
        with monkeypatch.context() as m:
            m.setattr(store, "record_switch", stop)
            with pytest.raises(RuntimeError):
                store.compact_days(spark, scratch, store.SIEM_RULES, S.SIEM, days, "c")
    assert stored() == before and len(before) == 8
    store.compact_days(spark, scratch, store.SIEM_RULES, S.SIEM, days, "c")
    store.write_batch(batches[2], scratch, store.SIEM_RULES, "run-2")
    assert stored() == before
    assert read_table(spark, scratch, "siem", S.SIEM).select("event_date", F.input_file_name()).distinct().count() == 2
    assert store.replaced_batches(spark, scratch, store.SIEM_RULES).count() == 8


def test_round_run_again_after_compaction_changes_nothing(spark, scratch):
    from seclog.sources import store
    from tests.helpers import at, probe_rows

    # A made-up service with two open incidents; it answers again in the round.
    open_rows = [(f"{k:064d}", "availability", at(minutes=k), "web", "Host is unreachable.", 80, False, k) for k in (1, 2)]
    feed = spark.createDataFrame(open_rows, "alert_id string, rule string, ts timestamp, host string, message string, port int, resolved boolean, probe_id long")
    for k, row in enumerate(open_rows):
        store.write_batch(feed.filter(F.col("alert_id") == row[0]), scratch, store.SIEM_RULES, f"old-{k}")
    probes = probe_rows(spark, [(at(minutes=10), 9, "web", 80, True)])

    def unresolved():
        incidents = jobs.availability_round_job(spark, scratch, probes, at(minutes=10))
        return [r["alert_id"] for r in incidents.filter("NOT resolved").collect()]

    assert unresolved() == [open_rows[1][0]]
    n = read_table(spark, scratch, "siem", S.SIEM).count()
    store.compact_days(spark, scratch, store.SIEM_RULES, S.SIEM, [at().date()], "c")
    assert unresolved() == [open_rows[1][0]] and read_table(spark, scratch, "siem", S.SIEM).count() == n == 3


def test_batch_stored_again_after_compaction_or_reprocessing_adds_nothing(spark, data_dir, scratch):
    from seclog.sources.store import compact_days
    r = raw(spark, data_dir)
    day = dt.date(2026, 3, 4)
    jobs.ingest_syslog_job(r, scratch, "first")

    def rows(name, schema):
        return sorted(map(str, read_table(spark, scratch, name, schema).drop("batch_id").collect()))

    before = rows("syslog", S.INGEST_ROWS), rows("siem", S.SIEM)
    compact_days(spark, scratch, "syslog", S.INGEST_ROWS, [day], "compacted")
    compact_days(spark, scratch, "siem/source=ingest", S.SIEM, [day], "compacted")
    jobs.ingest_syslog_job(r, scratch, "first")
    assert (rows("syslog", S.INGEST_ROWS), rows("siem", S.SIEM)) == before
    jobs.reprocess_syslog_range_job(r, scratch, day, day, "again")
    jobs.ingest_syslog_job(r, scratch, "first")
    assert (rows("syslog", S.INGEST_ROWS), rows("siem", S.SIEM)) == before


@pytest.mark.parametrize("job", ["ingest", "reprocess"])
def test_stored_lines_are_not_held_in_memory(spark, scratch, monkeypatch, job):
    lines = raw_lines(spark, GOLDEN + [None, "sudo without a header"])

    def persist(*_):
        raise AssertionError("parsed lines are many times larger than their files")

    monkeypatch.setattr(type(lines), "persist", persist)
    if job == "ingest":
        jobs.ingest_syslog_job(lines, scratch, "lines")
    else:
        jobs.reprocess_syslog_range_job(lines, scratch, T0, T0, "lines")
    stored = read_ingest(spark, scratch).collect()
    assert sorted(map(str, stored)) == sorted(map(str, SL.ingest_rows(lines).select(*S.INGEST_COLUMNS).collect()))
    assert {r["destination"] for r in stored} == {"syslog", "siem"}
