"""Edges of the SSH, USB and availability rules on small tables built here.

All log lines, host names and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seclog.operators import availability as AV
from seclog.operators import feed
from seclog.operators import syslog as SL
from seclog.operators.ssh import ssh_alerts
from seclog.operators.windows import usb_alerts
from tests.helpers import T0, at, empty_history, probe_rows, raw_lines, win_rows

RUN = at(minutes=10)


def sshd(host, body, ts):
    return (f"<38>Jan  1 00:00:01 {host} sshd[7]: {body}", ts)


def failed(host, addr, ts, user="root"):
    return sshd(host, f"Failed password for {user} from {addr} port 4022 ssh2", ts)


def accepted(host, addr, ts):
    return sshd(host, f"Accepted password for deploy from {addr} port 4022 ssh2", ts)


def run(spark, lines, run_at=RUN, **kw):
    stored = SL.stored_syslog(raw_lines(spark, lines))
    return [r.asDict(recursive=True) for r in ssh_alerts(stored, run_at=run_at, **kw).orderBy("ts", "host").collect()]


def inside(i):
    return at(minutes=1, seconds=i)


def test_threshold_is_inclusive(spark):
    assert run(spark, [failed("h1", "10.0.0.1", inside(i)) for i in range(9)]) == []
    lines = [failed("h1", "10.0.0.1", inside(i)) for i in range(6)] + \
            [failed("h1", "10.0.0.2", inside(10 + i)) for i in range(4)]
    out = run(spark, lines)
    assert len(out) == 1
    a = out[0]
    assert a["count"] == 10 and a["message"] == "Failed SSH connections in last 10 min: 10 "
    assert a["connections"] == [{"rhost": "10.0.0.1", "count": 6}, {"rhost": "10.0.0.2", "count": 4}]
    assert a["ts"] == RUN.replace(tzinfo=None) and a["rule"] == "ssh" and len(a["alert_id"]) == 64


def test_ties_by_address(spark):
    lines = [failed("h1", "10.0.0.2", inside(i)) for i in range(5)] + \
            [failed("h1", "10.0.0.1", inside(10 + i)) for i in range(5)]
    assert [c["rhost"] for c in run(spark, lines)[0]["connections"]] == ["10.0.0.1", "10.0.0.2"]


def test_window_edges(spark):
    nine = [failed("h1", "10.0.0.1", inside(i)) for i in range(9)]
    assert run(spark, nine + [failed("h1", "10.0.0.1", at(minutes=0))]) == []
    assert len(run(spark, nine + [failed("h1", "10.0.0.1", at(minutes=10))])) == 1
    assert run(spark, nine + [failed("h1", "10.0.0.1", at(minutes=10, seconds=1))]) == []


def test_empty_address_counts_null_does_not(spark):
    nine = [failed("h1", "10.0.0.1", inside(i)) for i in range(9)]
    with_empty = nine + [sshd("h1", "input_userauth_request: invalid user bob [preauth]", inside(30))]
    with_null = nine + [sshd("h1", "Accepted publickey for bob from 10.0.0.1 port 1 ssh2", inside(30))]
    out = run(spark, with_empty)
    assert len(out) == 1 and {"rhost": "", "count": 1} in out[0]["connections"]
    assert run(spark, with_null) == []


def test_failures_only(spark):
    ok = [accepted("h1", "10.0.0.1", inside(i)) for i in range(10)]
    assert len(run(spark, ok)) == 1
    assert run(spark, ok, failures_only=True) == []


def test_source_cap(spark):
    lines = [failed("h1", f"10.0.{i // 200}.{i % 200}", inside(i)) for i in range(101)]
    out = run(spark, lines)
    assert out[0]["count"] == 100 and len(out[0]["connections"]) == 100


def test_host_cap_ranks_all_rows(spark):
    busy = [(f"<30>Jan  1 00:00:01 busy cron[1]: job {i}", inside(i)) for i in range(50)]
    lines = [failed("h1", "10.0.0.1", inside(i)) for i in range(10)] + busy
    assert len(run(spark, lines)) == 1
    assert run(spark, lines, max_hosts=1) == []


def test_replay_alerts_twice(spark):
    lines = [failed("h1", "10.0.0.1", at(minutes=7, seconds=i)) for i in range(10)]
    out = run(spark, lines, run_at=None)
    assert [a["ts"] for a in out] == [at(minutes=10).replace(tzinfo=None), at(minutes=15).replace(tzinfo=None)]


def test_replay_equals_single_runs(spark):
    lines = [failed(f"h{i % 3}", f"10.0.0.{i % 7}", at(seconds=17 * i)) for i in range(300)]
    replay = run(spark, lines, run_at=None, limit=5, max_hosts=2, max_sources=3)
    singles = []
    for k in range(0, 20):
        singles += run(spark, lines, run_at=T0 + dt.timedelta(minutes=5 * k), limit=5, max_hosts=2, max_sources=3)
    def key(a):
        return a["ts"], a["host"]

    assert sorted(replay, key=key) == sorted(singles, key=key)
    assert all(a["count"] == sum(c["count"] for c in a["connections"]) for a in replay)


def test_result_does_not_depend_on_partitioning(spark):
    lines = [failed(f"h{i % 4}", f"10.0.0.{i % 9}", at(seconds=13 * i)) for i in range(400)]
    raw = raw_lines(spark, lines)
    a = ssh_alerts(SL.stored_syslog(raw.repartition(1)), limit=5).collect()
    b = ssh_alerts(SL.stored_syslog(raw.repartition(7, "message")), limit=5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


# --- USB ---------------------------------------------------------------------

def test_usb_sample_gives_two_alerts(spark):
    rows = [(at(minutes=9, seconds=i * 0.3), 2003 + (i % 3), "LAB-07") for i in range(90)]
    rows += [(at(minutes=9, seconds=i * 0.5), 2100, "LIBRARY-2") for i in range(25)]
    out = usb_alerts(win_rows(spark, rows), run_at=RUN).orderBy("host").collect()
    assert [r["host"] for r in out] == ["LAB-07", "LIBRARY-2"]
    assert {r["message"] for r in out} == {"Newly discovered USB device."}


def test_usb_edges(spark):
    assert usb_alerts(win_rows(spark, [(at(minutes=9), 2005, "PC1")]), run_at=RUN).count() == 0
    many = [(at(minutes=9, seconds=i), 2003, f"PC{i:02d}") for i in range(11)]
    assert usb_alerts(win_rows(spark, many), run_at=RUN).count() == 10
    assert usb_alerts(win_rows(spark, [(at(minutes=9), 2003, None)]), run_at=RUN).count() == 0
    assert usb_alerts(win_rows(spark, []), run_at=RUN).count() == 0


# --- availability ---------------------------------------------------------------

def incidents(spark, seqs):
    rows, pid = [], 0
    for (host, port), states in seqs.items():
        for i, up in enumerate(states):
            pid += 1
            rows.append((at(minutes=i), pid, host, port, up))
    out = AV.incident_history(probe_rows(spark, rows)).collect()
    return sorted(((r["host"], r["port"], int((r["ts"] - T0.replace(tzinfo=None)).total_seconds() // 60),
                    None if r["resolved_time"] is None
                    else int((r["resolved_time"] - T0.replace(tzinfo=None)).total_seconds() // 60))
                   for r in out))


def test_history_cases(spark):
    assert incidents(spark, {("a", 80): [True, True]}) == []
    assert incidents(spark, {("a", 80): [False, False, False]}) == [("a", 80, 0, None)]
    assert incidents(spark, {("a", 80): [True, False, False, True]}) == [("a", 80, 1, 3)]
    assert incidents(spark, {("a", 80): [False, True, False]}) == [("a", 80, 0, 1), ("a", 80, 2, None)]
    assert incidents(spark, {("a", 80): [False], ("a", 443): [True]}) == [("a", 80, 0, None)]


def test_step_resolves_only_the_oldest(spark):
    hist = spark.createDataFrame([
        ("id-old", "availability", at(minutes=-30), "a", "Host is unreachable.", None, None, 80, False, None, 1,
         None, None, None, None, None),
        ("id-new", "availability", at(minutes=-20), "a", "Host is unreachable.", None, None, 80, False, None, 2,
         None, None, None, None, None),
    ], empty_history(spark).schema)
    probes = probe_rows(spark, [(at(seconds=5), 10, "a", 80, True)])
    out = AV.availability_step(probes, feed.latest_view(hist), T0).collect()
    assert len(out) == 1 and out[0]["alert_id"] == "id-old" and out[0]["change"] == "resolve"
    assert out[0]["resolved_time"] == at(seconds=5).replace(tzinfo=None)
    down = probe_rows(spark, [(at(seconds=5), 11, "b", 80, False), (at(seconds=50), 12, "b", 80, False)])
    opened = AV.availability_step(down, feed.latest_view(hist), T0).collect()
    assert len(opened) == 1 and opened[0]["probe_id"] == 12 and opened[0]["change"] == "open"


def fold(checks):
    """Plain-Python version: run the rule check by check from an empty state."""
    out, open_ = [], {}
    for ts, pid, host, port, up in sorted(checks, key=lambda c: (c[2], c[3], c[0], c[1])):
        key = (host, port)
        if not up and key not in open_:
            open_[key] = [host, port, pid, ts, None]
            out.append(open_[key])
        elif up and key in open_:
            open_.pop(key)[4] = ts
    return sorted(tuple(x) for x in out)


def test_history_equals_sequential_fold(spark, data_dir):
    probes = spark.read.parquet(f"{data_dir}/sf0.01/probes.parquet")
    checks = [(r["ts"], r["probe_id"], r["host"], r["port"], r["is_up"])
              for r in probes.dropDuplicates(["probe_id"]).filter("is_up is not null").collect()]
    got = sorted((r["host"], r["port"], r["probe_id"], r["ts"], r["resolved_time"])
                 for r in AV.incident_history(probes).collect())
    assert got == fold(checks)


def replay_fold(checks, stored):
    """Plain-Python version of the minute-by-minute rounds from the stored incidents."""
    state = {r["alert_id"]: dict(r) for r in stored}
    minute = dt.timedelta(minutes=1)
    by_minute = {}
    for ts, pid, host, port, up in checks:
        m = ts.replace(second=0, microsecond=0)
        cur = by_minute.setdefault(m, {}).get((host, port))
        if cur is None or (ts, pid) > (cur[0], cur[1]):
            by_minute[m][(host, port)] = (ts, pid, up)
    if not by_minute:
        return state
    m, last = min(by_minute), max(by_minute)
    import hashlib
    while m <= last:
        for (host, port), (ts, pid, up) in by_minute.get(m, {}).items():
            opened = sorted((v for v in state.values() if v["host"] == host and v["port"] == port
                             and v["resolved"] is False), key=lambda v: (v["ts"], v["alert_id"]))
            if not up and not opened:
                us = int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
                aid = hashlib.sha256(f"availability|{host}|{port}|{pid}|{us}".encode()).hexdigest()
                state[aid] = dict(alert_id=aid, host=host, port=port, probe_id=pid, ts=ts,
                                  message="Host is unreachable.", resolved=False, resolved_time=None)
            elif up and opened:
                state[opened[0]["alert_id"]].update(resolved=True, resolved_time=ts)
        m += minute
    return state


def test_replay_rounds_equal_minute_fold(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    probes = spark.read.parquet(f"{root}/probes.parquet")
    latest = feed.latest_view(spark.read.parquet(f"{root}/alert_history.parquet"))
    stored = [r.asDict() for r in latest.filter("rule = 'availability'").select(
        "alert_id", "host", "port", "probe_id", "ts", "message", "resolved", "resolved_time").collect()]
    checks = [(r["ts"], r["probe_id"], r["host"], r["port"], r["is_up"])
              for r in probes.filter("is_up is not null").collect()]
    expect = replay_fold(checks, stored)
    got = {r["alert_id"]: r.asDict() for r in AV.replay_rounds(probes, latest).collect()}
    assert got.keys() == expect.keys()
    for k, v in expect.items():
        g = got[k]
        assert (g["resolved"], g["resolved_time"], g["probe_id"], g["ts"]) == (
            v["resolved"], v["resolved_time"], v["probe_id"], v["ts"]), k


# --- Reports on odd input ------------------------------------------------------

def test_failures_leave_the_sum_after_the_window(spark):
    """Ten made-up failures, then logins inside, at the edge of and after their window."""
    from seclog.operators.sshd_stats import success_after_failures
    rows = [(at(seconds=k), "h", "10.0.0.1", "u", "failure") for k in range(10)]
    rows += [(at(seconds=s), "h", "10.0.0.1", "u", "successful") for s in (9, 599, 600, 1300)]
    records = spark.createDataFrame(rows, "ts timestamp, host string, rhost string, user string, authentication string")
    assert [r["failures"] for r in success_after_failures(records, limit=9).orderBy("ts").collect()] == [10, 10, 9]


def test_rest_of_a_line_ends_at_its_break_and_refused_sessions_count(spark):
    """Made-up sudo lines: a break before the word that marks noise, and a refused session."""
    head = "<85>Mar  2 10:00:00 web01 sudo:      eve : "
    lines = [head + "TTY=pts/0 ; PWD=/ ; USER=root ; COMMAND=/bin/ls\nsession",
             head + "user NOT in sudoers ; TTY=pts/0 ; PWD=/ ; USER=root ; COMMAND=/usr/bin/tmux new-session"]
    raw = spark.createDataFrame(
        [(at(minutes=1), "syslog", "10.0.0.2", line) for line in lines], "ts timestamp, type string, sender_ip string, message string")
    assert [r["rest"][-7:] for r in SL.stored_syslog(raw).collect()] == ["/bin/ls"]
    assert [(r["user"], r["refusals"]) for r in SL.sudo_refusals(raw).collect()] == [("eve", 1)]
