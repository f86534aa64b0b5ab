"""Queries without reference SQL, checked against brute force, round trips or bounds."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from seclog.operators import graph
from seclog.plans import queries as Q


def _records(spark, root):
    return [r.asDict() for r in Q.sshd_connection_records(spark, root).collect()]


def test_approx_distinct_sources_bounds(spark, data_dir):
    root = f"{data_dir}/odd"
    exact = {(r["host"], r["day"]): r for r in Q.distinct_sources_per_host(spark, root).collect()}
    approx = {(r["host"], r["day"]): r for r in Q.approx_distinct_sources_per_host(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a["records"] == e["records"]
        if e["sources"] <= 10:
            assert a["sources_est"] == e["sources"]
        else:
            assert abs(a["sources_est"] - e["sources"]) <= 0.06 * e["sources"]


def test_heavy_sources_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    recs = [r for r in _records(spark, root) if r["rhost"] != ""]
    counts, n = Counter(r["rhost"] for r in recs), len(recs)
    got = {r["rhost"]: r["records_est"] for r in Q.approx_top_sources(spark, root).collect()}
    for addr, c in counts.items():
        if c >= 0.01 * n:
            assert addr in got
        if c < 0.005 * n:
            assert addr not in got
    for addr, est in got.items():
        assert abs(est - counts[addr]) <= 0.05 * counts[addr]


def test_count_percentiles_ranks(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    per = Counter()
    for r in _records(spark, root):
        us = int(r["ts"].timestamp() * 1_000_000)
        per[(r["host"], us - us % 600_000_000)] += 1
    cs = sorted(per.values())
    row = Q.ssh_count_percentiles(spark, root).collect()[0]
    assert row["windows"] == len(cs) and row["max_count"] == cs[-1]
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        lo = sum(1 for c in cs if c < v)
        hi = sum(1 for c in cs if c <= v)
        target = q * len(cs)
        assert lo - 0.01 * len(cs) <= target <= hi + 0.01 * len(cs)


def test_components_equal_union_find(spark, data_dir):
    root = f"{data_dir}/odd"
    edges = {(r["host"], r["rhost"]) for r in _records(spark, root)
             if r["authentication"] == "failure" and r["rhost"] != ""}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for h, a in edges:
        parent[find(("host", h))] = find(("rhost", a))
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    expect = {}
    for members in groups.values():
        label = min(v[1] for v in members if v[0] == "host")
        for kind, name in members:
            expect[(kind, name)] = (label, len(members))
    got = {(r["kind"], r["vertex"]): (r["component"], r["size"])
           for r in graph.connected_components(graph.failure_edges(Q._records(spark, root))).collect()}
    assert got == expect


def test_export_json_round_trip(spark, data_dir):
    root = f"{data_dir}/odd"
    latest = {r["alert_id"]: r.asDict(recursive=True) for r in Q.incident_latest_view(spark, root).collect()}
    for r in Q.export_alerts_json(spark, root).collect():
        doc = json.loads(r["json"])
        src = latest[r["alert_id"]]
        assert list(doc)[0] == "alert_id" and "ts" not in doc
        assert doc["@timestamp"] == src["ts"].strftime("%Y-%m-%dT%H:%M:%S.") + f"{src['ts'].microsecond // 1000:03d}Z"
        for k, v in src.items():
            if k in ("ts", "resolved_time"):
                continue
            if v is None:
                assert k not in doc
            else:
                assert doc[k] == v, k


def test_security_feed_and_idempotent_write(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fd = Q.security_feed(spark, root)
    counts = {r["rule"]: r["count"] for r in fd.groupBy("rule").count().collect()}
    assert counts["ssh"] == Q.ssh_alerts_replay(spark, root).count()
    assert counts["usb"] == Q.usb_alerts_replay(spark, root).count()
    assert counts["availability"] == Q.availability_history(spark, root).count()
    assert counts["sudo"] == Q.parse_sudo_fields(spark, root).count()
    new = Q.write_alerts_idempotent(spark, root)
    stored = {r["alert_id"] for r in spark.read.parquet(f"{root}/alert_history.parquet").select("alert_id").collect()}
    ids = [r["alert_id"] for r in new.select("alert_id").collect()]
    assert len(ids) == len(set(ids)) and not (set(ids) & stored)
    assert set(ids) == {r["alert_id"] for r in fd.select("alert_id").collect()} - stored


def test_run_all_rules_at_tick(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    import datetime as dt
    tick = dt.datetime(2026, 3, 4, 12, 0, tzinfo=dt.timezone.utc)
    out = Q.run_all_rules_at(spark, root, run_at=tick)
    assert out.columns[-1] == "change"
    ssh = Q.ssh_alerts_run(spark, root, run_at=tick).count()
    usb = Q.usb_alerts_run(spark, root, run_at=tick).count()
    av = Q.availability_step(spark, root, round_start=tick - dt.timedelta(minutes=1)).count()
    assert out.count() == ssh + usb + av
    off = Q.run_all_rules_at(spark, root, run_at=tick + dt.timedelta(minutes=1))
    assert off.filter(F.col("rule") == "ssh").count() == 0


def test_login_model_flags_held_out_oddities(spark):
    """A user's regular logins train the model; a login at another hour from a new address scores highest."""
    import datetime as dt

    from seclog.operators.anomaly import login_anomalies
    from tests.helpers import T0
    rows = []
    for d in range(30):  # made-up history: deploy logs in at 09:00 from one address
        rows.append((T0 + dt.timedelta(days=d, hours=9), "h1", "10.0.0.5", "deploy", "successful", "m"))
    rows.append((T0 + dt.timedelta(days=31, hours=9), "h1", "10.0.0.5", "deploy", "successful", "m"))
    rows.append((T0 + dt.timedelta(days=31, hours=3), "h1", "203.0.113.9", "deploy", "successful", "m"))
    recs = spark.createDataFrame(rows, "ts timestamp, host string, rhost string, user string, "
                                       "authentication string, message string")
    out = login_anomalies(recs, T0 + dt.timedelta(days=31)).orderBy(F.col("score").desc()).collect()
    assert out[0]["rhost"] == "203.0.113.9" and out[0]["anomalous"] and out[0]["new_source"]
    assert not out[1]["anomalous"]


def test_cross_platform_brute_force_joins_per_hour(spark):
    """Made-up rows: 198.51.100.4 fails on SSH and on Windows in the same hour."""
    from seclog.operators.reports import cross_platform_brute_force
    from tests.helpers import at, win_rows
    recs = spark.createDataFrame(
        [(at(minutes=5 + i), f"h{i % 2}", "198.51.100.4", "root", "failure", "m") for i in range(4)]
        + [(at(hours=3), "h1", "198.51.100.9", "root", "failure", "m")],
        "ts timestamp, host string, rhost string, user string, authentication string, message string")
    msg = ("An account failed to log on.\n\nAccount For Which Logon Failed:\n\tAccount Name:\t\tbob\n\n"
           "Network Information:\n\tSource Network Address:\t198.51.100.4")
    win = win_rows(spark, [(at(minutes=30), 4625, "PC1", "Security", 7, msg),
                           (at(minutes=30), 4625, "PC1", "Security", 7, msg),
                           (at(minutes=40), 4625, "PC2", "Security", 8, msg),
                           (at(hours=3), 4624, "PC1", "Security", 9, msg)])
    out = [r.asDict() for r in cross_platform_brute_force(recs, win).collect()]
    assert len(out) == 1
    r = out[0]
    assert (r["address"], r["ssh_failures"], r["ssh_hosts"], r["windows_failures"], r["windows_hosts"]) == (
        "198.51.100.4", 4, 2, 2, 2)


def test_components_on_a_long_chain(spark):
    """A made-up chain h00 - a00 - h01 - a01 - ... labelled from the far end still converges."""
    edges = []
    for i in range(40):
        edges.append((f"h{39 - i:02d}", f"a{i:02d}"))
        edges.append((f"h{39 - i - 1:02d}" if i < 39 else "h00", f"a{i:02d}"))
    df = spark.createDataFrame(edges, "host string, rhost string").distinct()
    out = graph.connected_components(df).collect()
    assert {r["component"] for r in out} == {"h00"}
    assert {r["size"] for r in out} == {80}
