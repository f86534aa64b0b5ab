"""Rules that wait for what follows an event: equal to their definitions however the stream is cut."""

from __future__ import annotations

import datetime as dt
import random
import time

from seclog import schemas as S
from seclog.operators import syslog as SL
from seclog.sources.tables import read_table, stream_input
from seclog.streaming import jobs
from seclog.streaming.runs import read_alerts
from tests.helpers import at, probe_rows, raw_lines

MINUTE = dt.timedelta(minutes=1)


def run_in_lots(spark, scratch, rows, lots, schema, start):
    """Each lot of ``rows`` arrives as two files, one micro-batch each, and the job is started again for it."""
    source, store, checkpoint = f"{scratch}/source", f"{scratch}/store", f"{scratch}/checkpoint"
    size = -(-len(rows) // (2 * lots))
    for k in range(2 * lots):
        spark.createDataFrame(rows[k * size:(k + 1) * size], schema).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1.1)
        if k % 2:
            start(stream_input(spark, source, schema, max_files=1), store, checkpoint).awaitTermination()
    return store


def test_break_ins_in_time_order_across_restarts(spark, scratch):
    r = random.Random(3)
    events = sorted((at(seconds=r.randrange(3600)) + dt.timedelta(microseconds=r.randrange(3)), r.choice("ab"), r.random() < 0.9) for _ in range(500))
    # Made-up lines: one address fails, and sometimes gets in, on two hosts.
    lines = [(f"<38>Mar  1 10:00:00 {host} sshd[7]: {'Failed' if fails else 'Accepted'} password for root from 198.51.100.7 port 22 ssh2", ts)
             for ts, host, fails in events]
    lines.append(("<30>Mar  1 11:10:00 a cron[1]: other programs move time on too", at(seconds=3590)))
    lines.sort(key=lambda line: line[1])
    rows = [tuple(row) for row in raw_lines(spark, lines).collect()]
    store = run_in_lots(spark, scratch, rows, 3, S.RAW_SYSLOG, lambda df, store, checkpoint: jobs.break_in_stream(
        SL.stored_syslog(df), store, checkpoint, window="2 minutes"))
    newest = max(ts for _, ts in lines)
    expected = []
    for ts, host, fails in events:
        n = sum(f and h == host and ts - 2 * MINUTE < t <= ts for t, h, f in events)
        if not fails and n >= 10 and ts + MINUTE < newest:
            expected.append((ts.replace(tzinfo=None), host, "198.51.100.7", "root", n))
    found = read_table(spark, store, "break_ins", jobs.BREAK_INS).select(*jobs.BREAK_INS.names)
    assert len(expected) > 10 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_services_that_are_no_longer_checked(spark, scratch):
    r = random.Random(5)
    checks = sorted(((at(minutes=r.randrange(600)), k, f"h{k % 7}", 22 if k % 2 else 80, r.choice([True, False, None])) for k in range(300)), key=lambda c: c[0])
    checks += [checks[-1], (at(minutes=640), 999, "h1", 1, None)]
    store = run_in_lots(spark, scratch, [tuple(row) for row in probe_rows(spark, checks).collect()], 3, S.PROBES, jobs.unchecked_services_stream)
    expected = set()
    for ts, _, host, port, up in checks:
        later = [t for t, _, h, p, u in checks if (h, p) == (host, port) and u is not None and t > ts]
        end = ts + 10 * MINUTE
        if up is not None and (not later or min(later) > end) and end + MINUTE < at(minutes=640):
            expected.add((host, port, ts.replace(tzinfo=None), end.replace(tzinfo=None)))
    found = [tuple(row) for row in read_alerts(spark, store, "unchecked", ["host", "port", "last_check_ts", "ts"]).collect()]
    assert len(expected) > 10 and sorted(found) == sorted(expected)
