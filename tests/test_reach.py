"""Hosts within reach of a break-in, against a plain search over random logins."""

from __future__ import annotations

import random

from seclog.operators.reach import reached_hosts
from tests.helpers import at


def plain_reach(break_ins, logins, owners):
    seeds = {}
    for host, ts in break_ins:
        seeds[host] = min(ts, seeds.get(host, ts))
    reached = dict(seeds)
    while True:
        before = dict(reached)
        for host, address, ts in logins:
            if any(a == address and reached.get(o, ts) < ts for a, o in owners) and ts < reached.get(host, at(hours=999)):
                reached[host] = ts
        if reached == before:
            break
    rows = []
    for host, ts in reached.items():
        via = [o for h, address, t in logins if h == host and t == ts for a, o in owners if a == address and reached.get(o, ts) < ts]
        rows.append((host, ts.replace(tzinfo=None), host in seeds, None if seeds.get(host) == ts else min(via)))
    return sorted(rows)


def test_reach_equals_a_plain_search(spark):
    r = random.Random(8)
    for size in (4, 12, 30):
        hosts = [f"h{k}" for k in range(size)]
        owners = [(f"10.0.0.{k // 2}", h) for k, h in enumerate(hosts)] + [("10.0.0.1", hosts[0])]
        logins = [(r.choice(hosts), r.choice(["198.51.100.9", f"10.0.0.{r.randrange(size)}"]), at(minutes=r.randrange(60))) for _ in range(size * 4)]
        break_ins = [(r.choice(hosts), at(minutes=r.randrange(30))) for _ in range(1 + size // 10)]
        found = reached_hosts(*(spark.createDataFrame(rows, schema) for rows, schema in (
            (break_ins + break_ins[:1], "host string, ts timestamp"), (logins + logins[:3], "host string, rhost string, ts timestamp"),
            (owners, "rhost string, owner string"))))
        assert sorted(map(tuple, found.collect())) == plain_reach(break_ins, logins, owners)


def test_long_chain_and_no_break_in(spark):
    hosts = [f"c{k:02d}" for k in range(12)]
    owners = spark.createDataFrame([(f"10.1.0.{k}", h) for k, h in enumerate(hosts)], "rhost string, owner string")
    logins = spark.createDataFrame([(h, f"10.1.0.{k}", at(minutes=k + 1)) for k, h in enumerate(hosts[1:])], "host string, rhost string, ts timestamp")
    seed = spark.createDataFrame([(hosts[0], at())], "host string, ts timestamp")
    found = {r["host"]: r["from_host"] for r in reached_hosts(seed, logins, owners).collect()}
    assert found == dict(zip(hosts, [None, *hosts]))
    assert reached_hosts(seed.limit(0), logins, owners).count() == 0
