"""Alerts of late records and message templates. Log lines, hosts and addresses are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators import lateness as LT
from seclog.operators import syslog as SL
from seclog.operators.templates import template_catalog, template_of
from tests.helpers import at, collect_dicts, raw_lines


def failed(ts, host="web1"):
    return f"<38>Jan  1 00:00:01 {host} sshd[7]: Failed password for root from 10.0.0.9 port 4022 ssh2", ts


def test_restarted_stream_emits_late(spark):
    # The stream stops at 00:04 and starts again at 02:00, when it reads what had piled up.
    lines = [failed(at(minutes=1, seconds=i)) for i in range(4)] + [failed(at(minutes=5, seconds=i)) for i in range(9)]
    lines += [failed(at(minutes=30), "db1")]
    deliveries = spark.createDataFrame([(1, at(minutes=2), at(minutes=2), 1), (2, at(minutes=40), at(minutes=120), 2),
                                        (3, at(minutes=50), at(minutes=121), 2), (4, at(minutes=50), None, None)], S.SYSLOG_DELIVERIES)
    brought = {0: 1, 1: 1, 2: 1, 3: 1, 12: 3}  # the last line of the burst is read after the restart's first read
    arrivals = spark.createDataFrame([(ts, "192.0.2.1", brought.get(i, 2)) for i, (_, ts) in enumerate(lines)], S.SYSLOG_ARRIVALS)
    rows = LT.ssh_rows_known(SL.stored_syslog(raw_lines(spark, lines)), LT.known_from(arrivals, deliveries, "read_at"))
    found = collect_dicts(LT.restart_gaps(rows, deliveries), ["ts"])
    assert [(r["host"], r["count"], r["gap_s"], r["late_records"]) for r in found] == [("web1", 12, 110 * 60.0, 1)]
    assert found[0]["ts"] == at(minutes=10).replace(tzinfo=None)


def test_differences_of_stored_alerts(spark):
    def alerts(*rows):
        return spark.createDataFrame([("ssh", at(minutes=5), host, n, [(a, n)] if n else None) for host, n, a in rows],
                                     "rule string, ts timestamp, host string, count long, connections array<struct<rhost:string,count:long>>")

    stored = alerts(("same", 10, "10.0.0.1"), ("fewer", 11, "10.0.0.1"), ("other", 12, "10.0.0.1"), ("gone", 10, "10.0.0.1"), ("usb", None, ""))
    replay = alerts(("same", 10, "10.0.0.1"), ("fewer", 15, "10.0.0.1"), ("other", 12, "10.0.0.2"), ("lost", 10, "10.0.0.1"), ("usb", None, ""))
    found = {(r["host"], r["status"], r["stored_count"], r["replay_count"]) for r in LT.alert_differences(stored, replay).collect()}
    assert found == {("fewer", "changed", 11, 15), ("other", "changed", 12, 12), ("gone", "extra", 10, None), ("lost", "missing", None, 10)}


def test_templates(spark):
    cases = {"": "", " \t ": "", "a  b\tc": "a b c", "port 22, id=x9y": "port <*> <*>", " Ärger 1\n2 Ende ": "Ärger <*> <*> Ende"}
    got = spark.createDataFrame([(t,) for t in cases], "t string").select("t", template_of(F.col("t")).alias("p")).collect()
    assert {r["t"]: r["p"] for r in got} == cases


def test_template_catalog_keeps_every_message(spark):
    lines = [failed(at(minutes=1)), failed(at(minutes=2), "db1"), ("no header 7", at(minutes=3)), (None, at(minutes=4))]
    rows = collect_dicts(template_catalog(raw_lines(spark, lines)), ["rows"])
    assert [(r["program"], r["rows"], r["hosts"]) for r in rows] == [(None, 1, 1), ("sshd", 2, 2)]
    assert rows[0]["template"] == "no header <*>" and rows[0]["example"] == "no header 7"
