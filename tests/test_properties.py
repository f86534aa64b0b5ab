"""Randomised checks against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seclog.operators import availability as AV
from seclog.operators import sshd_stats as SS
from tests.helpers import T0, probe_rows
from tests.test_rules import fold

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

checks = st.lists(st.tuples(st.integers(0, 300), st.sampled_from(["a", "b"]), st.sampled_from([80, 443]),
                            st.booleans()), min_size=1, max_size=40)


@SETTINGS
@given(checks)
def test_history_equals_fold(spark, rows):
    data = [(T0 + dt.timedelta(minutes=m), i, h, p, up) for i, (m, h, p, up) in enumerate(rows)]
    got = sorted((r["host"], r["port"], r["probe_id"], r["ts"], r["resolved_time"])
                 for r in AV.incident_history(probe_rows(spark, data), bucket_us=7 * 60_000_000).collect())
    naive = [(ts.replace(tzinfo=None), pid, h, p, up) for ts, pid, h, p, up in data]
    assert got == fold(naive)


records = st.lists(st.tuples(st.integers(0, 24 * 60), st.sampled_from(["x", "y"]),
                             st.sampled_from(["failure", "successful", None]), st.sampled_from(["u1", "u2", None])),
                   min_size=1, max_size=40)


def sessions_naive(rows, gap_min):
    out = []
    by = {}
    for m, addr, auth, user in rows:
        by.setdefault(addr, []).append((m, auth, user))
    for addr, rs in by.items():
        rs.sort(key=lambda r: r[0])
        cur = [rs[0]]
        for r in rs[1:]:
            if r[0] - cur[-1][0] > gap_min:
                out.append((addr, cur))
                cur = [r]
            else:
                cur.append(r)
        out.append((addr, cur))
    return sorted((addr, c[0][0], c[-1][0], len(c), sum(1 for r in c if r[1] == "failure"),
                   len({r[2] for r in c if r[2] is not None}), any(r[1] == "successful" for r in c))
                  for addr, c in out)


@SETTINGS
@given(records)
def test_sessions_equal_naive(spark, rows):
    df = spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=m), "h", addr, user, auth, "m") for m, addr, auth, user in rows],
        "ts timestamp, host string, rhost string, user string, authentication string, message string")
    got = sorted((r["rhost"], int((r["start"] - T0.replace(tzinfo=None)).total_seconds() // 60),
                  int((r["end"] - T0.replace(tzinfo=None)).total_seconds() // 60), r["records"], r["failures"],
                  r["users"], r["succeeded"])
                 for r in SS.attempt_sessions(df, gap="30 minutes").collect())
    assert got == sessions_naive(rows, 30)


@SETTINGS
@given(records)
def test_success_after_failures_equal_naive(spark, rows):
    df = spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=m), "h", addr, user, auth, "m") for m, addr, auth, user in rows],
        "ts timestamp, host string, rhost string, user string, authentication string, message string")
    got = sorted((r["rhost"], int((r["ts"] - T0.replace(tzinfo=None)).total_seconds() // 60), r["failures"])
                 for r in SS.success_after_failures(df, limit=2, window="10 minutes").collect())
    expect = []
    for m, addr, auth, _user in rows:
        if auth == "successful":
            n = sum(1 for m2, a2, au2, _ in rows if a2 == addr and au2 == "failure" and m - 10 < m2 <= m)
            if n >= 2:
                expect.append((addr, m, n))
    assert got == sorted(expect)
