"""How far attacks got, against a plain scan over random events."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from seclog.operators.attacks import attack_sequences, regular_contacts
from tests.helpers import at

HOUR = dt.timedelta(hours=1)


def plain_sequences(records, sudo, kernel, windows, limit):
    found = []
    for host, rhost in {(h, a) for _, h, a, _ in records if a}:
        own = sorted(((t, outcome) for t, h, a, outcome in records if (h, a) == (host, rhost)), key=lambda row: row[0])
        sessions = [[own[0]]]
        for before, row in zip(own, own[1:]):
            if row[0] - before[0] > HOUR / 2:
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            failed = [t for t, outcome in session if outcome == "failure"]
            if len(failed) < limit:
                continue
            steps = [min((t for t, outcome in session if outcome == "successful" and t >= failed[limit - 1]), default=None)]
            usb = [(h, t) for h, t in kernel if h == host] + [(h, t) for h, t in windows if h.lower() == host.lower()]
            for events in ([e for e in sudo if e[0] == host], usb):
                steps.append(steps[-1] and min((t for _, t in events if steps[-1] < t <= steps[-1] + HOUR), default=None))
            found.append((host, rhost, session[0][0], *steps, 1 + sum(s is not None for s in steps)))
    return found


def test_sequences_equal_a_plain_scan(spark):
    r = random.Random(4)
    hosts = ["a", "A", "b"]
    records = [(at(minutes=r.randrange(48000)), r.choice(hosts), r.choice(["198.51.100.1", "198.51.100.2", ""]), r.choice(["failure", "failure", "successful", None])) for _ in range(6000)]
    records += records[:50]
    sudo, kernel, windows = ([(r.choice(hosts), at(minutes=r.randrange(48000))) for _ in range(n)] for n in (1500, 700, 700))
    frames = [spark.createDataFrame(records, "ts timestamp, host string, rhost string, authentication string"),
              *(spark.createDataFrame(rows, "host string, ts timestamp") for rows in (sudo, kernel, windows))]
    found = [tuple(row) for row in attack_sequences(*frames, limit=2).collect()]
    expected = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row) for row in plain_sequences(records, sudo, kernel, windows, 2)]
    assert {row[-1] for row in expected} == {1, 2, 3, 4} and sorted(map(str, found)) == sorted(map(str, expected))
    assert attack_sequences(frames[0].limit(0), *frames[1:]).count() == 0


def test_regular_contacts_stand_out(spark):
    r = random.Random(9)
    # Made-up visits: every 40 minutes with some jitter and repeats, every 3 days, and at random times.
    visits = {"198.51.100.1": [40 * k + r.random() for k in range(50)], "198.51.100.2": [4320 * k for k in range(12)],
              "198.51.100.3": [r.randrange(9000) for _ in range(80)], "198.51.100.4": [10 * k for k in range(9)]}
    records = [(at(minutes=m, seconds=s), "h", rhost, None) for rhost, minutes in visits.items() for m in minutes for s in (0, 0, 30)]
    found = {row["rhost"]: row for row in regular_contacts(spark.createDataFrame(records, "ts timestamp, host string, rhost string, authentication string")).collect()}
    assert set(found) == {"198.51.100.1", "198.51.100.2"}
    steps = [b - a for a, b in zip(visits["198.51.100.1"], visits["198.51.100.1"][1:])]
    row = found["198.51.100.1"]
    assert row["contacts"] == 50 and abs(row["period_s"] - 60 * statistics.median(steps)) < 1e-3 and row["regular_share"] == 1
    assert found["198.51.100.2"]["period_s"] == 4320 * 60 and found["198.51.100.2"]["first_ts"] == at().replace(tzinfo=None)
