"""Builders for small input tables used across tests."""

from __future__ import annotations

import datetime as dt

from seclog import schemas as S

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=UTC)


def at(seconds: float = 0, minutes: float = 0, hours: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds, minutes=minutes, hours=hours)


def raw_lines(spark, lines, sender="192.0.2.1", start=None, step_s=1.0):
    """raw_syslog rows; each item is a message or (message, ts[, sender])."""
    rows = []
    t = start or T0
    for i, item in enumerate(lines):
        if isinstance(item, tuple):
            msg, ts = item[0], item[1]
            snd = item[2] if len(item) > 2 else sender
        else:
            msg, ts, snd = item, t + dt.timedelta(seconds=i * step_s), sender
        rows.append((ts, "syslog", snd, msg))
    return spark.createDataFrame(rows, S.RAW_SYSLOG)


def win_rows(spark, rows):
    """win_events rows from (ts, event_id, host_name[, log_name[, record_number[, message]]])."""
    out = []
    for i, r in enumerate(rows):
        ts, eid, host = r[0], r[1], r[2]
        log = r[3] if len(r) > 3 else "Microsoft-Windows-DriverFrameworks-UserMode/Operational"
        rec = r[4] if len(r) > 4 else i
        msg = r[5] if len(r) > 5 else "event"
        out.append((ts, "wineventlog", eid, (host,), log, "provider", rec, "Information", msg))
    return spark.createDataFrame(out, S.WIN_EVENTS)


def probe_rows(spark, rows):
    """probes rows from (ts, probe_id, host, port, is_up)."""
    return spark.createDataFrame(rows, S.PROBES)


def empty_history(spark):
    return spark.createDataFrame([], S.ALERT_HISTORY)


def collect_dicts(df, order=None):
    rows = df.orderBy(*order).collect() if order else df.collect()
    return [r.asDict(recursive=True) for r in rows]
