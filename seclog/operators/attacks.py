"""Patterns in the times of SSH records: how far each attack got, and who comes back at regular intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclog.functions.timecols import duration_us, micros
from seclog.operators.sshd_stats import FAILURE, SUCCESS, in_sessions

SESSION = ["host", "rhost", "start"]


def first_after(marks: DataFrame, events: DataFrame, key: str, since: str, found: str, within: str) -> DataFrame:
    """``marks`` with ``found``, the time of the first event of the same ``key`` after ``since`` and up to ``within`` later.

    ``events`` are ``key, ts``. Time is cut into stretches of ``within``; a mark looks at its own
    stretch and at the first event of the next one, so a busy host's events never meet in one task.
    """
    step = duration_us(within)
    stretch = F.floor(F.col("t") / F.lit(step))
    timed = events.select(F.col(key).alias("k"), micros("ts").alias("t")).withColumn("stretch", stretch)
    leading = timed.groupBy("k", "stretch").agg(F.min("t").alias("t")).select("k", "t", (F.col("stretch") - 1).alias("stretch"))
    rows = marks.select(F.struct(*marks.columns).alias("mark"), F.col(key).alias("k"), micros(since).alias("t")).withColumn("stretch", stretch)
    both = rows.unionByName(timed.unionByName(leading).withColumn("event", F.col("t")), allowMissingColumns=True)
    # Latest first, so that everything later is a frame that only grows.
    later = Window.partitionBy("k", "stretch").orderBy(-F.col("t")).rangeBetween(Window.unboundedPreceding, -1)
    first = both.withColumn("first", F.min("event").over(later)).filter(F.col("mark").isNotNull())
    return first.select("mark.*", F.when(F.col("first") <= F.col("t") + F.lit(step), F.timestamp_micros("first")).alias(found))


def attack_sequences(records: DataFrame, sudo: DataFrame, kernel_usb: DataFrame, windows_usb: DataFrame, limit: int = 10,
                     within: str = "60 minutes") -> DataFrame:
    """``host, rhost, start, login_ts, sudo_ts, usb_ts, stage`` for every session with ``limit`` failures.

    The login must follow that many failures of its session; each later step must come ``within``
    the given time after the one before. ``sudo``, ``kernel_usb`` and ``windows_usb`` are ``host, ts``; names of
    Windows machines are compared without regard to case. ``stage`` counts the steps reached, failures included.
    """
    sessions = in_sessions(records).select(*SESSION, "ts", "authentication")
    order = F.row_number().over(Window.partitionBy(*SESSION).orderBy("ts"))
    attacks = (sessions.filter(F.col("authentication") == FAILURE).withColumn("nth", order)
               .filter(F.col("nth") == limit).select(*SESSION, F.col("ts").alias("since")))
    accepted = sessions.filter(F.col("authentication") == SUCCESS).join(attacks, SESSION).filter("ts >= since")
    logins = accepted.groupBy(*SESSION).agg(F.min("ts").alias("login_ts"))
    steps = first_after(logins, sudo, "host", "login_ts", "sudo_ts", within)
    steps = first_after(steps, kernel_usb, "host", "sudo_ts", "kernel_ts", within).withColumn("machine", F.lower("host"))
    steps = first_after(steps, windows_usb.select(F.lower("host").alias("machine"), "ts"), "machine", "sudo_ts", "windows_ts", within)
    steps = steps.select(*SESSION, "login_ts", "sudo_ts", F.least("kernel_ts", "windows_ts").alias("usb_ts"))
    reached = [F.col(c).isNotNull().cast("int") for c in ("login_ts", "sudo_ts", "usb_ts")]
    return attacks.drop("since").join(steps, SESSION, "left").withColumn("stage", F.lit(1) + reached[0] + reached[1] + reached[2])


def regular_contacts(records: DataFrame, least: int = 10, share: float = 0.8, tolerance: int = 10) -> DataFrame:
    """Addresses that contact a host at regular intervals, however long these are.

    A contact is a session of records at most a minute apart, so an address has one a minute at most and
    its times fit one task. ``regular_share`` of the times between contacts lie within ``tolerance`` percent
    of their median ``period_s``.
    """
    pair = ["host", "rhost"]
    starts = in_sessions(records, "1 minute").select(*pair, "start").distinct()
    step = micros("start") - F.lag(micros("start")).over(Window.partitionBy(*pair).orderBy("start"))
    found = starts.withColumn("step", step).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("contacts"), F.median("step").alias("period"), F.collect_list("step").alias("steps"),
        F.min("start").alias("first_ts"), F.max("start").alias("last_ts")).filter(F.col("contacts") >= least)
    near = F.filter("steps", lambda s: F.abs(s - F.col("period")) * 100 <= F.col("period") * tolerance)
    return found.withColumn("regular_share", F.size(near) / F.size("steps")).filter(F.col("regular_share") >= share).select(
        *pair, "contacts", (F.col("period") / 1_000_000).alias("period_s"), "regular_share", "first_ts", "last_ts")
