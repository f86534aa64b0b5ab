"""Reports over received syslog lines: volumes, identities, delays, priorities, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclog.functions import patterns as P
from seclog.functions.timecols import DAY_US, HOUR_US, SECOND_US, as_utc, micros, utc_day, utc_hour
from seclog.operators.quantiles import median_from_positions, sorted_positions
from seclog.operators.syslog import parse_header, with_priority


def host_identity_map(raw: DataFrame) -> DataFrame:
    """Sender addresses and the host names their lines carry (NULL when the header fails)."""
    per = parse_header(raw).groupBy("sender_ip", "host_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per.withColumn("names_for_sender", F.count("host_name").over(Window.partitionBy("sender_ip")))


def unparsable_hosts(raw: DataFrame) -> DataFrame:
    """Names that break the header pattern (they contain '-' or '.') but fit a looser one."""
    df = parse_header(raw).filter(~F.col("header_ok"))
    loose = F.nullif(F.regexp_extract(F.col("message"), P.LOOSE_HEADER, 0), F.lit(""))
    df = df.withColumn("_h", loose).filter(F.col("_h").isNotNull())
    name = F.substring_index(F.substring_index(F.col("_h"), " ", -2), " ", 1)
    prog = F.substring_index(F.col("_h"), " ", -1)
    return df.groupBy("sender_ip", name.alias("name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((prog == "sshd").cast("long")).alias("sshd_rows"),
        F.sum((prog == "sudo").cast("long")).alias("sudo_rows"),
    )


def header_time(date: str = "date", ts: str = "ts"):
    """The header's 'Mmm dd hh:mm:ss' as a UTC time, in the year of ``ts`` - or the year
    before when that would lie more than 180 days after ``ts`` (the header has no year)."""
    pat = r"^([A-Za-z]{3}) +([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    d = F.col(date)
    mon = F.array_position(F.array(*[F.lit(m) for m in P.MONTHS]), F.regexp_extract(d, pat, 1)).cast("int")
    day = F.regexp_extract(d, pat, 2).try_cast("int")
    hh = F.regexp_extract(d, pat, 3).try_cast("int")
    mi = F.regexp_extract(d, pat, 4).try_cast("int")
    ss = F.regexp_extract(d, pat, 5).try_cast("decimal(16,6)")
    year = F.year(utc_day(ts))

    def at(y):
        return F.try_make_timestamp(y, mon, day, hh, mi, ss, F.lit("UTC"))

    this_year = at(year)
    too_late = micros(this_year) - micros(ts) > F.lit(180 * DAY_US)
    return F.when(too_late, at(year - 1)).otherwise(this_year)


def clock_skew_by_host(raw: DataFrame, late_after_s: float = 300.0) -> DataFrame:
    """Arrival time minus header time per host: rows, median/max/min delay, late rows.

    Delays are sorted once (for the exact median) and the other figures are read from the
    same sorted copy, so the raw lines are parsed once.
    """
    df = (parse_header(raw).filter(F.col("header_ok"))
          .select("host", ((micros("ts") - micros(header_time())) / F.lit(float(SECOND_US))).alias("delay")))
    pos = sorted_positions(df.fillna({"delay": float("nan")}), "host", "delay")
    valid = F.when(~F.isnan("delay"), F.col("delay"))
    stats = pos.groupBy("host").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(valid).alias("max_delay_s"),
        F.min(valid).alias("min_delay_s"),
        F.sum((valid > late_after_s).cast("long")).alias("late_rows"),
    )
    med = median_from_positions(pos.filter(~F.isnan("delay")), "host", "delay", "median_delay_s")
    return (stats.join(med, "host", "left")
            .select("host", "rows", "median_delay_s", "max_delay_s", "min_delay_s",
                    F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows")))


def host_volume_anomaly(raw: DataFrame, first_ts, last_ts, z_min: float = 3.0) -> DataFrame:
    """Hours in which a host logged far more than its hourly baseline.

    The baseline covers every UTC hour from ``first_ts`` to ``last_ts`` (hours without
    rows count as 0): mean and population standard deviation per host. Only hours with
    rows can reach ``z >= z_min``, so zero hours enter through the sums alone.
    """
    h0 = int(as_utc(first_ts).timestamp() * SECOND_US) // HOUR_US
    h1 = int(as_utc(last_ts).timestamp() * SECOND_US) // HOUR_US
    n_hours = h1 - h0 + 1
    per = parse_header(raw).groupBy("host", utc_hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("rows"))
    wh = Window.partitionBy("host")
    s1 = F.sum("rows").over(wh).cast("decimal(38,0)")
    s2 = F.sum(F.col("rows") * F.col("rows")).over(wh).cast("decimal(38,0)")
    h = F.lit(n_hours).cast("decimal(38,0)")
    df = per.withColumns({"_s1": s1, "_s2": s2})
    mean = F.col("_s1").cast("double") / F.lit(float(n_hours))
    var = ((F.col("_s2") * h - F.col("_s1") * F.col("_s1")).cast("double")) / float(n_hours * n_hours)
    df = df.withColumns({"mean": mean, "std": F.sqrt(F.greatest(var, F.lit(0.0)))})
    df = df.withColumn("z", F.when(F.col("std") > 0, (F.col("rows") - F.col("mean")) / F.col("std")))
    return df.filter((F.col("std") > 0) & (F.col("z") >= z_min)).select("host", "hour", "rows", "mean", "std", "z")


def log_volume_hourly(raw: DataFrame) -> DataFrame:
    return parse_header(raw).groupBy("host", "program", utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.octet_length("message"), F.lit(0))).cast("long").alias("bytes"),
    )


def facility_severity_counts(raw: DataFrame) -> DataFrame:
    return (with_priority(parse_header(raw))
            .groupBy(utc_day("ts").alias("day"), "facility", "severity")
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Datagrams received more than once: same time, sender and text (NULL text equal)."""
    return (raw.groupBy("ts", "sender_ip", "message").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))
