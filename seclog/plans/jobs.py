"""Batch jobs that store their results: ingest, rules, feed writes, reprocessing, export.

All jobs write into one store folder (see ``seclog.sources.store`` for the layout).
Each takes a ``batch_id`` naming the writer and run; rerunning a job with the same
batch id replaces its own output, and alert appends skip ids already stored, so
retries and reruns never duplicate rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seclog import schemas as S
from seclog.functions.timecols import MINUTE_US, as_utc, duration_us, in_utc_days
from seclog.operators import availability as AV, feed, syslog as SL
from seclog.operators.ssh import SSH_DEFAULTS, ssh_alerts
from seclog.operators.windows import select_channels, usb_alerts
from seclog.sources import store as ST
from seclog.sources.tables import read_table
from seclog.streaming.jobs import ingest_batch, sudo_siem_rows, syslog_rows


def ingest_syslog_job(raw: DataFrame, store: str, batch_id: str) -> None:
    """Store one batch of received lines in ``syslog`` (and sudo lines in ``siem``)."""
    ingest_batch(raw, store, batch_id)


def ingest_windows_job(events: DataFrame, store: str, batch_id: str, run_at) -> None:
    """Store the shipped Windows channels of one batch in ``beats``."""
    ST.write_batch(select_channels(events, run_at).select(*S.BEATS_COLUMNS), store, "beats", batch_id)


def reprocess_syslog_range_job(raw: DataFrame, store: str, first_date, last_date, batch_id: str) -> None:
    """Re-ingest the arrival days [first_date, last_date] and replace exactly those partitions."""
    first, last = _as_date(first_date), _as_date(last_date)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    rows = raw.filter(in_utc_days("ts", first, last))
    ST.replace_dates(syslog_rows(rows), store, "syslog", batch_id, days)
    ST.replace_dates(sudo_siem_rows(rows), store, ST.SIEM_INGEST, batch_id, days)


def _as_date(v) -> dt.date:
    if isinstance(v, dt.datetime):
        return as_utc(v).date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))


def stored_syslog_rows(spark: SparkSession, store: str, since=None, until=None) -> DataFrame:
    """Rows of the stored ``syslog`` table, pruned to the days of [since, until]."""
    t = read_table(spark, store, "syslog", S.INGEST_ROWS)
    if since is not None:
        t = t.filter((F.col("event_date") >= F.lit(as_utc(since).date())) & (F.col("ts") > F.lit(as_utc(since))))
    if until is not None:
        t = t.filter((F.col("event_date") <= F.lit(as_utc(until).date())) & (F.col("ts") <= F.lit(as_utc(until))))
    return SL.parse_header(t.select("ts", "sender_ip", "message", F.lit("syslog").alias("type")))


def ssh_alerts_job(spark: SparkSession, store: str, run_at, batch_id: str, **params) -> DataFrame:
    """One scheduled SSH run over the stored ``syslog`` table; appends new alerts to ``siem``."""
    p = {**SSH_DEFAULTS, **params}
    run_at = as_utc(run_at)
    since = run_at - dt.timedelta(microseconds=duration_us(p["window"]))
    alerts = ssh_alerts(stored_syslog_rows(spark, store, since, run_at), run_at=run_at, **p)
    return ST.append_alerts(alerts, store, batch_id, ST.stored_alert_ids(spark, store, run_at.date()))


def ssh_replay_job(spark: SparkSession, store: str, batch_id: str, **params) -> DataFrame:
    alerts = ssh_alerts(stored_syslog_rows(spark, store), run_at=None, **{**SSH_DEFAULTS, **params})
    return ST.append_alerts(alerts, store, batch_id)


def usb_alerts_job(spark: SparkSession, store: str, run_at, batch_id: str, max_hosts: int = 10) -> DataFrame:
    """One scheduled USB run over the stored ``beats`` table; appends new alerts to ``siem``."""
    run_at = as_utc(run_at)
    alerts = usb_alerts(last_minute_beats(spark, store, run_at), run_at=run_at, max_hosts=max_hosts)
    return ST.append_alerts(alerts, store, batch_id, ST.stored_alert_ids(spark, store, run_at.date()))


def last_minute_beats(spark: SparkSession, store: str, run_at: dt.datetime) -> DataFrame:
    """The stored days of ``beats`` that the minute up to ``run_at`` touches."""
    return read_table(spark, store, "beats", S.WIN_EVENTS).filter(
        F.col("event_date").between(F.lit((run_at - dt.timedelta(minutes=1)).date()), F.lit(run_at.date())))


def usb_replay_job(spark: SparkSession, store: str, batch_id: str, max_hosts: int = 10) -> DataFrame:
    beats = read_table(spark, store, "beats", S.WIN_EVENTS)
    return ST.append_alerts(usb_alerts(beats, run_at=None, max_hosts=max_hosts), store, batch_id)


def stored_feed(spark: SparkSession, store: str, history: DataFrame | None = None,
                exclude_batch: str | None = None, rule: str | None = None) -> DataFrame:
    """The stored feed as a change log: ``siem`` alert rows, plus an older history if given.

    ``exclude_batch`` leaves out what that batch wrote, also after its day has been compacted.
    """
    siem = read_table(spark, store, "siem", T.StructType([*S.SIEM.fields, ST.WRITTEN_BY]))
    siem = siem.filter(F.col("rule").isNotNull() if rule is None else F.col("rule") == rule)
    if exclude_batch is not None:
        siem = siem.filter((F.col("batch_id") != exclude_batch) & (F.coalesce("written_by", "batch_id") != exclude_batch))
    rows = siem.select(*S.ALERT_COLUMNS)
    if history is not None:
        older = history.select(*S.ALERT_COLUMNS)
        rows = (older if rule is None else older.filter(F.col("rule") == rule)).unionByName(rows)
    return rows


def availability_round_job(spark: SparkSession, store: str, probes: DataFrame, round_start,
                           history: DataFrame | None = None) -> DataFrame:
    """One availability round stored as appended versions; returns the incidents afterwards.

    New incidents and resolved versions are written as the round's own batch. The round
    reads the feed without its own batch, so a rerun recomputes the same changes and
    replaces them: it adds nothing and leaves older versions readable.
    """
    start = as_utc(round_start)
    bid = f"availability-round-{int(start.timestamp() * 1_000_000) // MINUTE_US}"
    before = feed.latest_view(stored_feed(spark, store, history, exclude_batch=bid, rule="availability"))
    changes = AV.availability_step(probes, before, start).persist()
    if not changes.isEmpty():
        ST.write_batch(changes.withColumn("rule", F.lit("availability")), store, ST.SIEM_RULES, bid)
    return AV.apply_changes(before, changes)


def security_feed_job(feed_rows: DataFrame, store: str, batch_id: str) -> None:
    """Store the united feed in ``siem``, partitioned by event date (replaces its own batch)."""
    ST.write_batch(feed_rows, store, ST.SIEM_RULES, batch_id)


def write_alerts_idempotent_job(spark: SparkSession, new_rows: DataFrame, store: str, batch_id: str,
                                history: DataFrame | None = None) -> DataFrame:
    """Append rows whose alert_id is not stored (in ``siem`` or the given history) yet."""
    known = stored_feed(spark, store, history).select("alert_id")
    return ST.append_alerts(new_rows, store, batch_id, known_ids=known)


def export_alerts_json_job(latest: DataFrame, folder: str) -> None:
    """Write one JSON document per alert as text lines into ``folder``."""
    feed.export_json(latest).select("json").write.mode("overwrite").text(folder)


def side_table_job(rows: DataFrame, store: str, name: str, batch_id: str) -> None:
    """Store a side table (noise lines, quarantined input) as its own batch."""
    ST.write_batch(rows, store, name, batch_id)


def run_all_rules_job(spark: SparkSession, store: str, probes: DataFrame, run_at,
                      history: DataFrame | None = None) -> DataFrame:
    """Every rule due at ``run_at``, stored with one write as the tick's own batch.

    SSH runs on multiples of 5 minutes, USB every minute, availability for the minute
    before the tick. A rerun of the tick recomputes against the feed without its own
    batch and replaces that batch, so it adds nothing.
    """
    run_at = as_utc(run_at)
    tick = int(run_at.timestamp() * 1_000_000)
    bid = f"tick-{tick // MINUTE_US}"
    parts = []
    if tick % (5 * MINUTE_US) == 0:
        since = run_at - dt.timedelta(minutes=10)
        parts.append(ssh_alerts(stored_syslog_rows(spark, store, since, run_at), run_at=run_at, **SSH_DEFAULTS))
    parts.append(usb_alerts(last_minute_beats(spark, store, run_at), run_at=run_at))
    before = feed.latest_view(stored_feed(spark, store, history, exclude_batch=bid, rule="availability"))
    parts.append(AV.availability_step(probes, before, run_at - dt.timedelta(minutes=1))
                 .withColumn("rule", F.lit("availability")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    rows = rows.persist()
    ST.write_batch(rows, store, ST.SIEM_RULES, bid)
    return rows
