"""What late records do to alerts: runs that missed rows, and streams that emitted late.

A record reaches the pipeline with a delivery, some time after it was received. A rule that runs
on schedule sees only what had arrived by then; a replay over the whole history sees everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclog.functions.timecols import duration_us, micros, seconds_between
from seclog.operators.ssh import SSH_DEFAULTS, rank_connections, runs_covering
from seclog.operators.syslog import with_record_fields


def known_from(arrivals: DataFrame, deliveries: DataFrame, time: str) -> DataFrame:
    """``ts, sender_ip, known_at``: the earliest ``time`` of the deliveries that brought a record."""
    times = deliveries.select("delivery_id", F.col(time).alias("known_at")).where(F.col("known_at").isNotNull())
    return arrivals.join(times, "delivery_id").groupBy("ts", "sender_ip").agg(F.min("known_at").alias("known_at"))


def ssh_rows_known(stored: DataFrame, known: DataFrame) -> DataFrame:
    """``ts, host, rhost, known_at`` of every stored row that arrived; lines are parsed before the join."""
    rows = with_record_fields(stored).select("ts", "sender_ip", "host", "rhost")
    return rows.join(known, ["ts", "sender_ip"]).select("ts", "host", "rhost", "known_at")


def alert_differences(stored: DataFrame, replay: DataFrame) -> DataFrame:
    """Alerts that were stored otherwise than a replay over all rows gives them.

    Both sides have ``rule, ts, host, count, connections``. ``status`` is 'missing' (only in the
    replay), 'extra' (only stored) or 'changed' (another count or other connections).
    """
    def side(alerts: DataFrame, name: str) -> DataFrame:
        return alerts.select("rule", "ts", "host", F.struct("count", "connections").alias(name))

    both = side(stored, "stored").join(side(replay, "replay"), ["rule", "ts", "host"], "full_outer")
    status = (F.when(F.col("stored").isNull(), "missing").when(F.col("replay").isNull(), "extra")
              .when(~F.col("stored").eqNullSafe(F.col("replay")), "changed"))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "rule", "ts", "host", "status", F.col("stored.count").alias("stored_count"), F.col("replay.count").alias("replay_count"))


def emission_times(rows: DataFrame, delay: str, every: str) -> DataFrame:
    """``run_at, emitted_at``: when a stream that waits ``delay`` for late rows emits each run.

    That is when it reads the first row with ``ts > run_at + delay``. Rows are first reduced to
    one per run, so the running minimum goes over the schedule only (about 100,000 runs a year).
    """
    every_us = duration_us(every)
    before = micros("ts") - F.lit(duration_us(delay) + 1)
    passed = F.timestamp_micros(before - F.pmod(before, F.lit(every_us)))
    steps = rows.groupBy(passed.alias("run_at")).agg(F.min("known_at").alias("known_at"))
    later = Window.orderBy(F.col("run_at").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = steps.select("run_at", F.min("known_at").over(later).alias("emitted_at"),
                           F.lead("run_at").over(Window.orderBy(F.col("run_at").desc())).alias("previous"))
    # Runs that no row passes by itself are emitted together with the next one.
    first = F.coalesce(micros("previous") + F.lit(every_us), micros("run_at"))
    return reached.select(F.explode(F.sequence(first, micros("run_at"), F.lit(every_us))).alias("run"), "emitted_at").select(
        F.timestamp_micros("run").alias("run_at"), "emitted_at")


def seen_by_stream(rows: DataFrame, read: DataFrame, delay: str, window: str, every: str) -> DataFrame:
    """``rows`` with each ``run_at`` whose window holds them and that a stream emitted after reading them.

    ``read`` are all rows the stream reads, counted or not: each one moves its time on.
    """
    runs = F.explode(runs_covering(F.col("ts"), duration_us(window), duration_us(every)))
    return rows.withColumn("run_at", runs).join(emission_times(read, delay, every), "run_at").where(F.col("known_at") <= F.col("emitted_at"))


def restart_gaps(rows: DataFrame, deliveries: DataFrame, delay: str = "1 minute") -> DataFrame:
    """SSH alerts that a stream emitted only when it was started again, later than scheduled.

    ``rows`` are those of :func:`ssh_rows_known` by the time they were read. A restart is the
    first read of a stream run other than the first. ``late_records`` are the host's connection
    records in the alert's window that were read after it had been emitted.
    """
    window, every = SSH_DEFAULTS["window"], SSH_DEFAULTS["every"]
    starts = deliveries.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(F.min("read_at").alias("emitted_at"))
    restarts = (starts.withColumn("first", F.min("emitted_at").over(Window.partitionBy()))  # one row for each stream run
                .where(F.col("emitted_at") > F.col("first")).select("emitted_at").distinct())
    runs = emission_times(rows, delay, every).join(restarts, "emitted_at").where(F.col("emitted_at") > F.col("run_at"))
    seen = rows.withColumn("run_at", F.explode(runs_covering(F.col("ts"), duration_us(window), duration_us(every)))).join(runs, "run_at")
    in_time = F.col("known_at") <= F.col("emitted_at")
    alerts = rank_connections(seen.where(in_time).select("run_at", "host", "rhost"),
                              *(SSH_DEFAULTS[k] for k in ("limit", "max_hosts", "max_sources")))
    late = seen.where(~in_time & F.col("rhost").isNotNull()).groupBy(F.col("run_at").alias("ts"), "host").agg(
        F.count(F.lit(1)).alias("late_records"))
    return (alerts.join(runs.withColumnRenamed("run_at", "ts"), "ts").join(late, ["ts", "host"], "left")
            .select("ts", "host", "count", "emitted_at", seconds_between("emitted_at", "ts").alias("gap_s"),
                    F.coalesce("late_records", F.lit(0)).cast("long").alias("late_records")))
