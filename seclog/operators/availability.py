"""Availability incidents: opened when a service is found down, resolved when it answers.

A service is ``(host, port)``. Checks with NULL ``is_up`` are dropped; copies of one
``probe_id`` are identical rows and never change the outcome.

``incident_history`` rebuilds what the once-a-minute rule leaves behind when run over
every check from an empty state: a down check whose previous check (by ``ts,
probe_id``) is up - or that has none - opens an incident, and the service's next up
check resolves it. The previous check is found without putting a whole service into
one task: checks are cut into hourly buckets, the last check of each bucket is an
aggregate, and the bucket before each bucket is a window over bucket rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.functions import patterns as P
from seclog.functions.alerts import alert_id, incident_alert_id, ts_key
from seclog.functions.timecols import HOUR_US, MINUTE_US, as_utc, duration_us, micros, seconds_between, utc_day, utc_minute

SERVICE = ["host", "port"]


def usable_checks(probes: DataFrame) -> DataFrame:
    """Checks that tell something: NULL ``is_up`` (the check itself failed) is dropped."""
    return probes.filter(F.col("is_up").isNotNull()).select("ts", "probe_id", "host", "port", "is_up")


def distinct_checks(probes: DataFrame) -> DataFrame:
    """Usable checks with repeated deliveries of one probe_id counted once."""
    return usable_checks(probes).dropDuplicates(["probe_id"])


def with_previous_state(checks: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Add ``prev_up``: ``is_up`` of the service's previous check by (ts, probe_id), NULL for the first."""
    return neighbour(checks, SERVICE, "is_up", "prev_up", "previous", bucket_us)


def neighbour(df: DataFrame, keys: list[str], value: str, out: str, direction: str,
              bucket_us: int = HOUR_US) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row of the same keys by (ts, probe_id).

    Rows are cut into time buckets. Inside a bucket a lag/lead finds the neighbour; at a
    bucket's edge it comes from the nearest non-empty bucket before (after), found by a
    window over one row per bucket. No window ever holds all rows of a key.
    """
    d = df.withColumn("_b", F.floor(micros("ts") / F.lit(bucket_us)))
    order = F.struct("ts", "probe_id")
    prev = direction == "previous"
    edge = (F.max_by if prev else F.min_by)(value, order)
    per_bucket = d.groupBy(*keys, "_b").agg(edge.alias("_edge"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    per_bucket = per_bucket.withColumn(
        "_across", (F.lag if prev else F.lead)("_edge").over(wb)).drop("_edge")
    joined = d.join(per_bucket, [*keys, "_b"], "inner")
    w = Window.partitionBy(*keys, "_b").orderBy("ts", "probe_id")
    inside = (F.lag if prev else F.lead)(value).over(w)
    return joined.withColumn(out, F.coalesce(inside, F.col("_across"))).drop("_b", "_across")


def incident_history(probes: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Every outage incident rebuilt from the checks (see the module docstring).

    A flapping service can change state at almost every check, so the resolution time
    (the next transition) is found with the same bucketed neighbour search.
    """
    checks = usable_checks(probes)
    prev = with_previous_state(checks, bucket_us)
    transitions = prev.filter(F.col("is_up") != F.coalesce(F.col("prev_up"), F.lit(True)))
    inc = neighbour(transitions.select("ts", "probe_id", "host", "port", "is_up"), SERVICE, "ts", "_next_ts",
                    "next", bucket_us).filter(~F.col("is_up"))
    return inc.select(
        incident_alert_id().alias("alert_id"),
        "host", "port", "probe_id", "ts",
        F.lit(P.DOWN_MESSAGE).alias("message"),
        F.col("_next_ts").isNotNull().alias("resolved"),
        F.col("_next_ts").alias("resolved_time"),
    )


def round_checks(checks: DataFrame) -> DataFrame:
    """The check that counts in each minute's round: the service's last one by (ts, probe_id)."""
    last = F.max_by(F.struct("is_up", "ts", "probe_id"), F.struct("ts", "probe_id"))
    return (checks.groupBy(*SERVICE, utc_minute("ts").alias("minute")).agg(last.alias("_c"))
            .select(*SERVICE, "minute", "_c.is_up", "_c.ts", "_c.probe_id"))


def open_incidents(latest: DataFrame) -> DataFrame:
    """Availability incidents still open in the latest view of the feed."""
    return latest.filter((F.col("rule") == "availability") & (F.col("resolved") == F.lit(False)))


def availability_step(probes: DataFrame, latest: DataFrame, round_start) -> DataFrame:
    """One round of the rule at ``round_start`` (a whole UTC minute).

    Down with no open incident: an 'open' row. Up with open incidents: a 'resolve' row
    for the oldest by (ts, alert_id); a second open incident stays open.
    """
    start = F.lit(as_utc(round_start)).cast("timestamp")
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(MINUTE_US))
    checks = usable_checks(probes).filter((F.col("ts") >= start) & (F.col("ts") < end))
    rc = round_checks(checks)
    oldest = (open_incidents(latest).groupBy(*SERVICE)
              .agg(F.min_by(F.struct("alert_id", "ts", "message", "probe_id"), F.struct("ts", "alert_id"))
                   .alias("o")))
    j = rc.join(oldest, SERVICE, "left")
    opened = j.filter(~F.col("is_up") & F.col("o").isNull()).select(
        incident_alert_id().alias("alert_id"), "host", "port", "probe_id", "ts",
        F.lit(P.DOWN_MESSAGE).alias("message"), F.lit(False).alias("resolved"),
        F.lit(None).cast("timestamp").alias("resolved_time"), F.lit("open").alias("change"))
    resolved = j.filter(F.col("is_up") & F.col("o").isNotNull()).select(
        F.col("o.alert_id").alias("alert_id"), "host", "port", F.col("o.probe_id").alias("probe_id"),
        F.col("o.ts").alias("ts"), F.col("o.message").alias("message"), F.lit(True).alias("resolved"),
        F.col("ts").alias("resolved_time"), F.lit("resolve").alias("change"))
    return opened.unionByName(resolved)


def apply_changes(incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """Incidents after a round: 'open' rows add incidents, 'resolve' rows replace by alert_id."""
    cols = S.INCIDENT_COLUMNS
    kept = incidents.select(*cols).join(changes.select("alert_id"), "alert_id", "left_anti")
    return kept.unionByName(changes.select(*cols))


def replay_rounds(probes: DataFrame, latest: DataFrame) -> DataFrame:
    """Final incident state after running the round minute after minute from the stored state.

    Closed form of the sequential fold: per service, the stored open incidents (oldest
    first) are resolved by the first up rounds, one per round; once none is left the
    service behaves as in ``incident_history`` over its round checks.
    """
    stored = latest.filter(F.col("rule") == "availability").select(*S.INCIDENT_COLUMNS)
    rounds = round_checks(usable_checks(probes))
    w = Window.partitionBy(*SERVICE).orderBy("minute")
    rounds = rounds.withColumns({
        "ups": F.sum(F.col("is_up").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "prev_up": F.lag("is_up").over(w),
    })
    open_ = (open_incidents(stored.withColumn("rule", F.lit("availability")))
             .withColumn("j", F.row_number().over(Window.partitionBy(*SERVICE).orderBy("ts", "alert_id"))))
    k = open_.groupBy(*SERVICE).agg(F.count(F.lit(1)).alias("k"))
    # Stored open incidents resolved by the j-th up round of their service.
    resolver = rounds.filter(F.col("is_up")).select(*SERVICE, F.col("ups").alias("j"),
                                                    F.col("ts").alias("_rts"))
    resolved_stored = (open_.join(resolver, [*SERVICE, "j"], "inner")
                       .withColumns({"resolved": F.lit(True), "resolved_time": F.col("_rts")})
                       .select(*S.INCIDENT_COLUMNS))
    # Rounds after the last stored incident is resolved behave as from an empty state.
    r = rounds.join(k, SERVICE, "left").withColumn("k", F.coalesce("k", F.lit(0)))
    phase2 = (F.col("k") == 0) | (F.col("ups") > F.col("k")) | ((F.col("ups") == F.col("k")) & ~F.col("is_up"))
    p2 = r.filter(phase2)
    trans = p2.filter(F.col("is_up") != F.coalesce(F.col("prev_up"), F.lit(True)))
    new = (trans.withColumn("_next", F.lead("ts").over(Window.partitionBy(*SERVICE).orderBy("minute")))
           .filter(~F.col("is_up"))
           .select(incident_alert_id().alias("alert_id"), "host", "port", "probe_id", "ts",
                   F.lit(P.DOWN_MESSAGE).alias("message"), F.col("_next").isNotNull().alias("resolved"),
                   F.col("_next").alias("resolved_time")))
    untouched = stored.join(resolved_stored.select("alert_id"), "alert_id", "left_anti")
    return untouched.unionByName(resolved_stored).unionByName(new)


def incident_durations(history: DataFrame) -> DataFrame:
    return history.select("host", "port", "probe_id", "ts", "resolved_time",
                          seconds_between("resolved_time", "ts").alias("duration_s"))


def mean_time_to_resolve(history: DataFrame) -> DataFrame:
    d = seconds_between("resolved_time", "ts")
    return history.groupBy(*SERVICE).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count("resolved_time").alias("resolved_incidents"),
        F.avg(d).alias("mean_resolve_s"),
        F.max(d).alias("max_resolve_s"),
    )


def flapping_services(history: DataFrame, min_incidents: int = 3) -> DataFrame:
    """Services that opened at least ``min_incidents`` incidents within one UTC hour."""
    from seclog.functions.timecols import utc_hour
    return (history.groupBy(*SERVICE, utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.coalesce(F.sum(seconds_between("resolved_time", "ts")), F.lit(0.0)).alias("down_s"))
            .filter(F.col("incidents") >= min_incidents))


def concurrent_outages(history: DataFrame, first_minute, last_minute, min_services: int = 2) -> DataFrame:
    """Minutes m in [first_minute, last_minute] in which at least ``min_services`` services were down.

    A service is down at m if one of its incidents has ``ts <= m`` and is open or has
    ``resolved_time > m``. Each incident expands to the minutes it covers.
    """
    lo = F.lit(int(as_utc(first_minute).timestamp() * 1_000_000) // MINUTE_US * MINUTE_US)
    hi = F.lit(int(as_utc(last_minute).timestamp() * 1_000_000) // MINUTE_US * MINUTE_US)
    t0 = micros("ts")
    first = F.greatest(t0 - F.pmod(t0, F.lit(MINUTE_US)) + F.when(F.pmod(t0, F.lit(MINUTE_US)) == 0, 0)
                       .otherwise(MINUTE_US), lo)
    r = micros("resolved_time") - F.lit(1)
    last = F.least(F.coalesce(r - F.pmod(r, F.lit(MINUTE_US)), hi), hi)
    mins = F.when(first <= last, F.sequence(first, last, F.lit(MINUTE_US))).otherwise(F.array().cast("array<bigint>"))
    cover = history.select(*SERVICE, F.explode(mins).alias("_m"))
    return (cover.groupBy("_m").agg(F.count_distinct(*[F.col(c) for c in SERVICE]).alias("services_down"))
            .filter(F.col("services_down") >= min_services)
            .select(F.timestamp_micros("_m").alias("minute"), "services_down"))


def availability_daily(probes: DataFrame) -> DataFrame:
    """Share of successful checks per service and UTC day."""
    c = distinct_checks(probes)
    return (c.groupBy(*SERVICE, utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("checks"), F.sum(F.col("is_up").cast("long")).alias("up_checks"))
            .withColumn("availability", F.col("up_checks") / F.col("checks")))


def silent_periods(checks: DataFrame, silence: str = "10 minutes") -> DataFrame:
    """``host, port, last_check_ts, ts`` wherever a service's next check comes more than ``silence`` later, or never.

    ``ts`` is when the silence had lasted that long. Checks are first reduced to the first and last
    one of each stretch of ``silence``, within which no service can fall silent.
    """
    limit = duration_us(silence)
    spans = checks.groupBy(*SERVICE, F.floor(micros("ts") / F.lit(limit)).alias("span")).agg(F.min("ts").alias("first"), F.max("ts").alias("last_check_ts"))
    following = F.lead("first").over(Window.partitionBy(*SERVICE).orderBy("span"))
    ends = spans.withColumn("gap", micros(following) - micros("last_check_ts")).filter(F.col("gap").isNull() | (F.col("gap") > limit))
    return ends.select(*SERVICE, "last_check_ts", F.timestamp_micros(micros("last_check_ts") + F.lit(limit)).alias("ts"))


def unchecked_alerts(silent: DataFrame) -> DataFrame:
    return silent.select("*", F.lit("unchecked").alias("rule"), F.lit(P.UNCHECKED_MESSAGE).alias("message"),
                         alert_id(F.lit("unchecked"), "host", "port", ts_key("last_check_ts")).alias("alert_id"))
