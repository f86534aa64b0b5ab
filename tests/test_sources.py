"""Readers of landed files and the table layout round trip."""

from __future__ import annotations

import json
import os

from seclog import schemas as S
from seclog.sources import store
from seclog.sources.tables import read_syslog_lines, read_table, read_windows_json


def test_text_lines_become_raw_rows(spark, scratch):
    folder = os.path.join(scratch, "sender=192.0.2.9")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8") as f:  # made-up lines
        f.write("<38>Jan  1 00:00:01 srv1 sshd[1]: Accepted password for zoë from 192.0.2.7 port 1 ssh2\n")
        f.write("not a syslog line\n")
    rows = read_syslog_lines(spark, scratch).collect()
    assert [r["sender_ip"] for r in rows] == ["192.0.2.9", "192.0.2.9"]
    assert rows[0]["message"].endswith("ssh2") and "zoë" in rows[0]["message"]
    assert all(r["ts"] is not None and r["type"] == "syslog" for r in rows)


def test_windows_json_lines(spark, scratch):
    doc = {"@timestamp": "2026-03-02T10:00:00.123456Z", "type": "wineventlog", "event_id": 2003,
           "host": {"name": "PC1"}, "log_name": "System", "source_name": "x", "record_number": 7,
           "level": "Information", "message": "made-up event"}
    with open(os.path.join(scratch, "e.json"), "w") as f:
        f.write(json.dumps(doc) + "\n")
    r = read_windows_json(spark, scratch).collect()[0]
    assert r["host"]["name"] == "PC1" and r["event_id"] == 2003 and r["ts"].microsecond == 123456
    assert r["ts"].hour == 10


def test_missing_table_reads_empty(spark, scratch):
    assert read_table(spark, scratch, "siem", S.SIEM).count() == 0


def test_batch_round_trip_and_replace(spark, scratch):
    from tests.helpers import at
    df = spark.createDataFrame([(at(hours=h), "x", "1.1.1.1", f"m{h}") for h in range(3)], S.RAW_SYSLOG)
    store.write_batch(df, scratch, "t", "b1")
    store.write_batch(df, scratch, "t", "b1")
    back = read_table(spark, scratch, "t", S.RAW_SYSLOG)
    assert sorted(r["message"] for r in back.collect()) == ["m0", "m1", "m2"]
    assert {r["batch_id"] for r in back.collect()} == {"b1"}
