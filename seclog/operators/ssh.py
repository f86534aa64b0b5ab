"""The SSH rule: hosts with many sshd connection records in a look-back window.

A run at ``run_at`` counts stored rows with ``run_at - window < ts <= run_at``. Hosts are
ranked by all their stored rows (any program) and the busiest ``max_hosts`` kept; for
each kept host the ``max_sources`` busiest remote addresses are kept; the alert's count
is their sum and needs ``count >= limit``. A replay evaluates every scheduled run of the
whole history in one job: each row is assigned to the runs whose window holds it.

Plan: one Generate assigns runs, one aggregation counts (run, host, address) with
map-side partial aggregation, one window ranks addresses per (run, host) and the
following aggregation reuses that partitioning, and a last window ranks hosts per run
(with a partial top-k before its shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclog.functions.alerts import ssh_alert_id, ssh_message
from seclog.functions.timecols import as_utc, ceil_datetime, duration_us, micros
from seclog.operators.syslog import with_record_fields

SSH_DEFAULTS = dict(limit=10, window="10 minutes", every="5 minutes", max_hosts=500, max_sources=100,
                    failures_only=False)


def runs_covering(ts: Column, window_us: int, every_us: int) -> Column:
    """Scheduled runs (multiples of ``every`` since the epoch) whose window (run - window, run] holds ts."""
    m = micros(ts)
    rem = F.pmod(m, F.lit(every_us))
    first = F.when(rem == 0, m).otherwise(m - rem + F.lit(every_us))
    last = m + F.lit(window_us - 1)
    seq = F.when(first <= last, F.sequence(first, last, F.lit(every_us))).otherwise(F.array().cast("array<bigint>"))
    return F.transform(seq, lambda x: F.timestamp_micros(x))


def lookback(df: DataFrame, run_at, window_us: int, ts: str = "ts") -> DataFrame:
    """Rows with ``run_at - window < ts <= run_at`` (the upper bound keeps future rows out)."""
    end = F.lit(as_utc(run_at)).cast("timestamp")
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(window_us))
    return df.filter((F.col(ts) > start) & (F.col(ts) <= end))


def counted_rows(stored: DataFrame, failures_only: bool = False) -> DataFrame:
    """(ts, host, rhost) for every stored row; rhost is the counted address or NULL.

    Rows that are not records stay (with a NULL address) because host ranking counts
    all stored rows; only the address counts skip them.
    """
    df = with_record_fields(stored)
    rhost = F.col("rhost")
    if failures_only:
        rhost = F.when(F.col("authentication") == "failure", rhost)
    return df.select("ts", "host", rhost.alias("rhost"))


def rank_connections(rows: DataFrame, limit: int = 10, max_hosts: int | None = 500,
                     max_sources: int | None = 100) -> DataFrame:
    """Alerts from ``(run_at, host, rhost)`` rows (rhost NULL for rows that only rank hosts)."""
    counts = rows.groupBy("run_at", "host", "rhost").agg(F.count(F.lit(1)).alias("n"))
    return rank_counts(counts, limit, max_hosts, max_sources)


def rank_counts(counts: DataFrame, limit: int = 10, max_hosts: int | None = 500,
                max_sources: int | None = 100) -> DataFrame:
    """Alerts from counted ``(run_at, host, rhost, n)`` groups.

    One window over (run, host) gives both the host total and the address ranks, so the
    counted groups are read once: the rows were already collapsed to one per address, so
    a window holds one run's distinct addresses of one host. (Computing the total as a
    separate aggregate would allow a partial top-k, but Spark then parses the raw rows
    twice, once per branch.)
    """
    # One partitioning and one ordering for both window functions: a single sort.
    w_host = Window.partitionBy("run_at", "host").orderBy(
        F.col("rhost").isNull(), F.col("n").desc(), F.col("rhost").asc())
    ranked = counts.withColumns({
        "host_rows": F.sum("n").over(w_host.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "src_rank": F.row_number().over(w_host),
    })
    keep = F.col("rhost").isNotNull()
    if max_sources is not None:
        keep = keep & (F.col("src_rank") <= max_sources)
    per_host = ranked.groupBy("run_at", "host").agg(
        F.max("host_rows").alias("host_rows"),
        F.sum(F.when(keep, F.col("n"))).alias("count"),
        F.sort_array(F.collect_list(F.when(keep, F.struct((-F.col("n")).alias("k"), F.col("rhost"),
                                                          F.col("n"))))).alias("_c"),
    )
    if max_hosts is not None:
        w_run = Window.partitionBy("run_at").orderBy(F.col("host_rows").desc(), F.col("host").asc())
        per_host = per_host.withColumn("_hr", F.row_number().over(w_run)).filter(F.col("_hr") <= max_hosts)
    alerts = per_host.filter(F.col("count") >= limit)
    return alerts.select(
        "host",
        F.col("count").cast("long").alias("count"),
        F.transform("_c", lambda x: F.struct(x["rhost"].alias("rhost"), x["n"].alias("count"))).alias("connections"),
        ssh_message("count").alias("message"),
        F.col("run_at").alias("ts"),
        F.lit("ssh").alias("rule"),
        ssh_alert_id("host", "run_at").alias("alert_id"),
    )


def ssh_alerts(stored: DataFrame, run_at=None, limit: int = 10, window: str = "10 minutes",
               every: str = "5 minutes", max_hosts: int | None = 500, max_sources: int | None = 100,
               failures_only: bool = False) -> DataFrame:
    """SSH alerts for one run (``run_at`` given) or for every scheduled run (``run_at=None``).

    ``stored`` are the rows of the ``syslog`` table (see ``stored_syslog``). The rule
    counts every record with an address - accepted logins and closed connections
    included; ``failures_only=True`` counts only failed attempts. ``None`` lifts a cap.
    """
    window_us, every_us = duration_us(window), duration_us(every)
    if run_at is not None:
        base = lookback(stored, run_at, window_us)
        rows = counted_rows(base, failures_only).withColumn("run_at", F.lit(as_utc(run_at)).cast("timestamp"))
    else:
        rows = (counted_rows(stored, failures_only)
                .withColumn("run_at", F.explode(runs_covering(F.col("ts"), window_us, every_us))))
    return rank_connections(rows, limit, max_hosts, max_sources)


def next_tick(latest, every: str = "5 minutes"):
    """The first scheduled run at or after ``latest`` (the run that sees the newest rows)."""
    return ceil_datetime(latest, duration_us(every))


def alert_episodes(alerts: DataFrame, every: str = "5 minutes") -> DataFrame:
    """Merge a host's alerts at consecutive runs into one episode (gaps and islands)."""
    step = duration_us(every)
    w = Window.partitionBy("host").orderBy("ts")
    df = alerts.withColumn("_g", (micros("ts") / F.lit(step)).cast("long") - F.row_number().over(w))
    return (df.groupBy("host", "_g").agg(
        F.min("ts").alias("first_run"),
        F.max("ts").alias("last_run"),
        F.count(F.lit(1)).alias("alerts"),
        F.max("count").alias("max_count"),
        F.sum("count").alias("total_count"),
    ).drop("_g"))
