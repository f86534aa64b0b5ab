"""Windows events: channel selection (the beats table), the USB rule and event reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclog.functions import patterns as P
from seclog.functions.alerts import usb_alert_id
from seclog.functions.timecols import HOUR_US, MINUTE_US, as_utc, duration_us, micros, seconds_between, utc_day
from seclog.operators.quantiles import exact_median
from seclog.operators.ssh import lookback, runs_covering


def select_channels(events: DataFrame, run_at, recent_hours: int = P.RECENT_ONLY_HOURS,
                    channels=P.ALWAYS_SHIPPED_CHANNELS, recent_channel: str = P.RECENT_ONLY_CHANNEL) -> DataFrame:
    """Shipped Windows events: the listed channels, and the Application channel only for the
    ``recent_hours`` before ``run_at``. Rows keep every column; ``event_date`` is added."""
    since = F.timestamp_micros(F.unix_micros(F.lit(as_utc(run_at)).cast("timestamp")) - F.lit(recent_hours * HOUR_US))
    keep = (F.col("type") == "wineventlog") & (
        F.col("log_name").isin(*channels) | ((F.col("log_name") == recent_channel) & (F.col("ts") >= since)))
    return events.filter(keep).withColumn("event_date", utc_day("ts"))


def latest_ts(df: DataFrame, ts: str = "ts"):
    """The greatest timestamp of a table (one small aggregate)."""
    return df.agg(F.max(ts)).first()[0]


def usb_events(beats: DataFrame, event_ids=P.USB_EVENT_IDS) -> DataFrame:
    """Driver events that signal a USB device, from hosts with a name (any channel)."""
    return beats.filter(F.col("event_id").isin(*event_ids) & F.col("host.name").isNotNull())


def usb_alerts(beats: DataFrame, run_at=None, window: str = "1 minute", every: str = "1 minute",
               event_ids=P.USB_EVENT_IDS, max_hosts: int | None = 10) -> DataFrame:
    """One alert per host that logged a USB driver event in the window up to each run.

    Hosts are ranked by their event count (ties by name) and the first ``max_hosts``
    kept; the count is then discarded. There is no memory of devices seen before.
    """
    window_us, every_us = duration_us(window), duration_us(every)
    ev = usb_events(beats, event_ids)
    if run_at is not None:
        rows = lookback(ev, run_at, window_us).withColumn("run_at", F.lit(as_utc(run_at)).cast("timestamp"))
    else:
        rows = ev.withColumn("run_at", F.explode(runs_covering(F.col("ts"), window_us, every_us)))
    counts = rows.groupBy("run_at", F.col("host.name").alias("host")).agg(F.count(F.lit(1)).alias("n"))
    return rank_usb_hosts(counts, max_hosts)


def rank_usb_hosts(counts: DataFrame, max_hosts: int | None = 10) -> DataFrame:
    """Alerts from counted ``(run_at, host, n)`` groups: the busiest ``max_hosts`` per run."""
    if max_hosts is not None:
        w = Window.partitionBy("run_at").orderBy(F.col("n").desc(), F.col("host").asc())
        counts = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_hosts)
    return counts.select(
        "host",
        F.lit(P.USB_MESSAGE).alias("message"),
        F.col("run_at").alias("ts"),
        F.lit("usb").alias("rule"),
        usb_alert_id("host", "run_at").alias("alert_id"),
    )


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per (host.name, log_name, record_number): the earliest copy of a resent event."""
    cols = events.columns
    agg = events.groupBy(F.col("host.name").alias("_hn"), "log_name", "record_number").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("ts")).alias("_r"))
    return agg.select("_r.*")


def event_summary(events: DataFrame) -> DataFrame:
    """Daily events per host, channel and id, with resent copies measured."""
    return (events.groupBy(F.col("host.name").alias("host"), "log_name", "event_id", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("record_number").alias("records"))
            .withColumn("resent", F.col("events") - F.col("records")))


def usb_devices(events: DataFrame, event_ids=P.USB_EVENT_IDS) -> DataFrame:
    """First and last sighting of each USB device path on each host."""
    dev = F.nullif(F.regexp_extract(F.col("message"), P.USB_DEVICE, 0), F.lit(""))
    df = usb_events(events, event_ids).withColumn("device", dev).filter(F.col("device").isNotNull())
    return df.groupBy(F.col("host.name").alias("host"), "device").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"))


def failed_logon_rows(events: DataFrame) -> DataFrame:
    """Failed Windows logons (event 4625) with the failing account and the remote address."""
    msg = F.col("message")
    ev = events.filter((F.col("event_id") == P.FAILED_LOGON_EVENT_ID) & msg.isNotNull())
    return ev.withColumns({
        "host_name": F.col("host.name"),
        "account": F.nullif(F.regexp_extract(msg, P.FAILED_LOGON_ACCOUNT, 1), F.lit("")),
        "source": F.nullif(F.regexp_extract(msg, P.FAILED_LOGON_SOURCE, 1), F.lit("")),
    })


def failed_logons(events: DataFrame) -> DataFrame:
    """Windows failed logons per host, account, source address and UTC day.

    Resent copies (same host, channel and record number) count once.
    """
    ev = failed_logon_rows(events)
    return ev.groupBy(F.col("host_name").alias("host"), "account", "source", utc_day("ts").alias("day")).agg(
        F.count_distinct("log_name", "record_number").alias("failures"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def shipping_delay(events: DataFrame, arrivals: DataFrame, event_ids=P.USB_EVENT_IDS) -> DataFrame:
    """Delay between an event and its arrival at the collector, per host and UTC day.

    Resent copies count once, and events that never arrived are left out. ``missed_usb`` are
    the USB driver events that arrived after the minute tick whose run covers them.
    """
    event = ["ts", "log_name", "record_number"]
    seen = events.select(F.lower("host.name").alias("host"), *event, "event_id").distinct()
    arrived = arrivals.groupBy(*event).agg(F.min("received_at").alias("received_at"))
    tick = micros("ts") + F.pmod(-micros("ts"), F.lit(MINUTE_US))
    late = F.col("event_id").isin(*event_ids) & (micros("received_at") > tick)
    rows = seen.join(arrived, event).filter(F.col("received_at").isNotNull()).select(
        "host", utc_day("ts").alias("day"), seconds_between("received_at", "ts").alias("delay"), late.cast("long").alias("late"))
    rows = rows.withColumn("_key", F.to_json(F.struct("host", "day")))
    totals = rows.groupBy("_key", "host", "day").agg(
        F.count(F.lit(1)).alias("events"), F.max("delay").alias("max_delay_s"), F.sum("late").alias("missed_usb"))
    return totals.join(exact_median(rows, "_key", "delay", "median_delay_s"), "_key").select(
        "host", "day", "events", "median_delay_s", "max_delay_s", "missed_usb")


def record_gaps(events: DataFrame, span: int = 1_000_000) -> DataFrame:
    """Runs of record numbers that are missing between two received events of one machine's channel.

    Numbers are first put in order within stretches of ``span``. Only the ends of stretches and of
    gaps are then ordered over the whole channel, so a busy one does not meet in one task.
    """
    channel = ["host", "log_name"]
    numbers = events.filter(F.col("host.name").isNotNull()).groupBy(
        F.lower("host.name").alias("host"), "log_name", F.floor(F.col("record_number") / F.lit(span)).alias("stretch"), "record_number").agg(
        F.max("ts").alias("before_ts"), F.min("ts").alias("after_ts"))
    following = F.struct(F.col("record_number").alias("number"), F.col("after_ts").alias("ts"))
    within = Window.partitionBy(*channel, "stretch").orderBy("record_number")
    ends = numbers.withColumns({"next": F.lead(following).over(within), "first": F.lag("record_number").over(within).isNull()}).filter(
        F.col("first") | F.col("next").isNull() | (F.col("next.number") > F.col("record_number") + 1))
    across = F.lead(following).over(Window.partitionBy(*channel).orderBy("record_number"))
    gaps = ends.withColumn("next", F.coalesce("next", across)).filter(F.col("next.number") > F.col("record_number") + 1)
    return gaps.select(*channel, (F.col("record_number") + 1).alias("first_missing"), (F.col("next.number") - 1).alias("last_missing"),
                       (F.col("next.number") - F.col("record_number") - 1).alias("missing"), "before_ts", F.col("next.ts").alias("after_ts"))
