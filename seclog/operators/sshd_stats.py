"""Reports over sshd connection records: who is tried, from where, and how attacks unfold.

Inputs are the rows of ``connection_records`` (ts, host, rhost, user, authentication,
message). Sequential questions (sessions, failures just before a login, first login
from an address) are answered with time buckets so that a hot host or address is
spread over many tasks instead of landing in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclog.functions.timecols import HOUR_US, duration_us, micros, utc_day

FAILURE = "failure"
SUCCESS = "successful"


def _has_address(df: DataFrame) -> DataFrame:
    return df.filter(F.col("rhost") != "")


def failed_logins_by_user(records: DataFrame) -> DataFrame:
    f = records.filter((F.col("authentication") == FAILURE) & F.col("user").isNotNull())
    return f.groupBy("user").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct(F.when(F.col("rhost") != "", F.col("rhost"))).alias("sources"),
        F.count_distinct("host").alias("hosts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def top_source_addresses(records: DataFrame, k: int = 100) -> DataFrame:
    """The k addresses with the most records (ties by address); a global top-k."""
    counts = _has_address(records).groupBy("rhost").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("host").alias("hosts"))
    top = counts.orderBy(F.col("records").desc(), F.col("rhost").asc()).limit(k)
    w = Window.orderBy(F.col("records").desc(), F.col("rhost").asc())
    return top.select(F.row_number().over(w).alias("rank"), "rhost", "records", "hosts")


def distinct_sources_per_host(records: DataFrame) -> DataFrame:
    return records.groupBy("host", utc_day("ts").alias("day")).agg(
        F.count_distinct(F.when(F.col("rhost") != "", F.col("rhost"))).alias("sources"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_distinct_sources_per_host(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct addresses per host and day from mergeable HLL sketches.

    Sketches of 2^14 buckets (about 0.8% relative error) are exact while a group is small;
    the sketch column can be stored per day and unioned later for long histories.
    """
    addr = F.when(F.col("rhost") != "", F.col("rhost"))
    return (records.groupBy("host", utc_day("ts").alias("day"))
            .agg(F.hll_sketch_agg(addr, lg_k).alias("_s"), F.count(F.lit(1)).alias("records"))
            .select("host", "day", F.hll_sketch_estimate("_s").cast("double").alias("sources_est"), "records"))


def heavy_sources(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses holding at least ``share`` of all records with an address.

    Counts come from one aggregation with map-side combining, so they are exact; the
    total is a one-row aggregate joined on a constant key.
    """
    rec = _has_address(records)
    counts = rec.groupBy("rhost").agg(F.count(F.lit(1)).alias("n"))
    total = rec.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    return (counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .filter(F.col("n") >= F.lit(share) * F.col("_total"))
            .select("rhost", F.col("n").cast("double").alias("records_est")))


def ssh_count_percentiles(records: DataFrame, window: str = "10 minutes", accuracy: int = 10000) -> DataFrame:
    """Distribution of per-host record counts in tumbling windows (approximate quantiles)."""
    step = duration_us(window)
    m = micros("ts")
    per = records.groupBy("host", (m - F.pmod(m, F.lit(step))).alias("_w")).agg(F.count(F.lit(1)).alias("c"))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return per.agg(
        F.count(F.lit(1)).alias("windows"), F.max("c").alias("max_count"), q.alias("_q")
    ).select("windows", "max_count",
             F.col("_q")[0].cast("double").alias("p50"),
             F.col("_q")[1].cast("double").alias("p90"),
             F.col("_q")[2].cast("double").alias("p99"))


def invalid_user_names(records: DataFrame) -> DataFrame:
    msg = F.col("message")
    inv = records.filter((msg.contains("for invalid user") | msg.contains("input_userauth_request: invalid user"))
                         & F.col("user").isNotNull())
    return inv.groupBy("user").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct(F.when(F.col("rhost") != "", F.col("rhost"))).alias("sources"),
        F.count_distinct("host").alias("hosts"),
    )


def accepted_logins(records: DataFrame) -> DataFrame:
    return (records.filter(F.col("authentication") == SUCCESS)
            .groupBy("host", "user", "rhost")
            .agg(F.count(F.lit(1)).alias("logins"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def new_source_for_user(records: DataFrame) -> DataFrame:
    """First accepted login of a user from each address, when the user had logged in before.

    ``prior_logins`` (the user's accepted logins strictly earlier) is a prefix count: per
    user and hour an aggregate, a window over the hour rows, and a window inside one
    (user, hour) - never a window over all of a user's logins.
    """
    succ = records.filter(F.col("authentication") == SUCCESS).select("user", "rhost", "host", "ts")
    first = (succ.groupBy("user", "rhost")
             .agg(F.min_by(F.struct("ts", "host"), F.struct("ts", "host")).alias("_f"))
             .select("user", "rhost", "_f.ts", "_f.host"))
    hour = F.floor(micros("ts") / F.lit(HOUR_US))
    hourly = succ.groupBy("user", hour.alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    hourly = hourly.withColumn("_before_hour", F.coalesce(F.sum("_n").over(
        Window.partitionBy("user").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    marks = first.select("user", "rhost", "host", "ts", F.lit(0).alias("_w"))
    logins = succ.select("user", F.lit(None).cast("string").alias("rhost"), F.lit(None).cast("string").alias("host"),
                         "ts", F.lit(1).alias("_w"))
    both = marks.withColumn("_first", F.lit(True)).unionByName(logins.withColumn("_first", F.lit(False)))
    both = both.withColumns({"_h": hour, "_t": micros("ts")})
    w = Window.partitionBy("user", "_h").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    within = both.withColumn("_in_hour", F.coalesce(F.sum("_w").over(w), F.lit(0))).filter(F.col("_first"))
    out = within.join(hourly.select("user", "_h", "_before_hour"), ["user", "_h"], "inner")
    return (out.withColumn("prior_logins", (F.col("_before_hour") + F.col("_in_hour")).cast("long"))
            .filter(F.col("prior_logins") > 0)
            .select("user", "rhost", "ts", "host", "prior_logins"))


def success_after_failures(records: DataFrame, limit: int = 10, window: str = "10 minutes") -> DataFrame:
    """Accepted logins from an address with at least ``limit`` failures on that host in (ts - window, ts].

    A failure adds one to a running sum at its time and takes it away a window later, so
    the sum at a login is the number of failures in its window, at linear cost. Sums run per
    (host, address, time bucket of one window): a failure also enters the next bucket, where
    it expires, so a hot pair is spread over its buckets.
    """
    w_us = duration_us(window)
    at = micros("ts")
    bucket = F.floor(at / F.lit(w_us))

    def step(b, t, change: int):
        return F.struct(b.alias("_b"), t.alias("_t"), F.lit(change).alias("_f"))

    is_fail = F.col("authentication") == FAILURE
    steps = F.when(is_fail, F.array(step(bucket, at, 1), step(bucket + 1, at, 1), step(bucket + 1, at + w_us, -1))).otherwise(
        F.array(step(bucket, at, 0)))
    rows = records.filter(F.col("authentication").isin(FAILURE, SUCCESS)).select(
        "host", "rhost", "ts", "user", (F.col("authentication") == SUCCESS).alias("_s"), F.inline(steps))
    until = Window.partitionBy("host", "rhost", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("failures", F.sum("_f").over(until))
            .filter(F.col("_s") & (F.col("failures") >= limit))
            .select("ts", "host", "rhost", "user", F.col("failures").cast("long").alias("failures")))


def in_sessions(records: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Records with the ``start`` of their session: records of one address on one host, at most ``gap`` apart.

    Records are bucketed by ``gap``; two records in one bucket are less than ``gap``
    apart, so a bucket never splits a session. Session starts are found over bucket
    rows (first and last time per bucket) and joined back to the records.
    """
    g = duration_us(gap)
    rec = _has_address(records).withColumn("_b", F.floor(micros("ts") / F.lit(g)))
    buckets = rec.groupBy("host", "rhost", "_b").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    w = Window.partitionBy("host", "rhost").orderBy("_b")
    prev_hi = F.lag("_hi").over(w)
    starts = buckets.withColumn(
        "_start", F.when(prev_hi.isNull() | ((micros("_lo") - micros(prev_hi)) > F.lit(g)), F.col("_lo")))
    starts = starts.withColumn("start", F.last("_start", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))).select("host", "rhost", "_b", "start")
    return rec.join(starts, ["host", "rhost", "_b"], "inner")


def attempt_sessions(records: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """One row per session (see ``in_sessions``): its length, outcomes and user names."""
    return in_sessions(records, gap).groupBy("host", "rhost", "start").agg(
        F.max("ts").alias("end"),
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("authentication") == FAILURE).cast("long")).alias("failures"),
        F.count_distinct("user").alias("users"),
        F.max(F.coalesce(F.col("authentication") == SUCCESS, F.lit(False))).alias("succeeded"),
    ).select("host", "rhost", "start", "end", "records",
             F.coalesce("failures", F.lit(0)).cast("long").alias("failures"), "users", "succeeded")


def source_profile_daily(records: DataFrame) -> DataFrame:
    """Per address and day: reach (hosts, user names) and outcome counts."""
    user = F.when(F.col("user") != "", F.col("user"))
    return _has_address(records).groupBy("rhost", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("authentication") == FAILURE).cast("long")).alias("failures"),
        F.sum((F.col("authentication") == SUCCESS).cast("long")).alias("successes"),
        F.count_distinct("host").alias("hosts"),
        F.count_distinct(user).alias("users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).select("rhost", "day", "records",
             F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
             F.coalesce("successes", F.lit(0)).cast("long").alias("successes"),
             "hosts", "users", "first_ts", "last_ts")
