"""Every query as a function of ``(spark, root)``: read the delivered tables under ``root``
and return the result DataFrame (lazy; nothing is collected).

Parameters the rules take (run times, caps, thresholds) are keyword arguments with the
rule's defaults. Where a run time has no natural default it is derived from the data:
the scheduled run that sees the newest rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.functions.timecols import MINUTE_US, as_utc, ceil_datetime, floor_datetime, in_utc_days
from seclog.operators import anomaly, attacks, availability as AV, feed, graph, lateness, networks, reach, reports, sshd_stats as SS
from seclog.operators import syslog as SL, syslog_stats as ST, templates, windows as WN
from seclog.operators.ssh import SSH_DEFAULTS, alert_episodes, next_tick, ssh_alerts
from seclog.sources.tables import read_alert_history, read_input, read_probes, read_syslog, read_win_arrivals, read_windows_events

FIVE_MINUTES_US = 5 * MINUTE_US


def _bounds(df: DataFrame, ts: str = "ts"):
    row = df.agg(F.min(ts), F.max(ts)).first()
    return row[0], row[1]


# ---------------------------------------------------------------------------
# Syslog ingest and normalisation
# ---------------------------------------------------------------------------

def ingest_syslog(spark: SparkSession, root: str) -> DataFrame:
    """Parsed, noise-free, routed syslog rows ('syslog', plus 'siem' for sudo)."""
    return SL.ingest_rows(read_syslog(spark, root)).select(*S.INGEST_COLUMNS)


def normalize_syslog(spark: SparkSession, root: str) -> DataFrame:
    """Every received line with all header, sshd and sudo fields, labels, noise marks and tags."""
    return SL.normalize(read_syslog(spark, root))


def sshd_connection_records(spark: SparkSession, root: str) -> DataFrame:
    return SL.connection_records(SL.stored_syslog(read_syslog(spark, root))).select(*SL.RECORD_COLUMNS)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return SL.connection_records(SL.stored_syslog(read_syslog(spark, root))).select(*SL.RECORD_COLUMNS)


def parse_sudo_fields(spark: SparkSession, root: str) -> DataFrame:
    return SL.sudo_rows(read_syslog(spark, root)).select(*SL.SUDO_COLUMNS)


def sudo_audit(spark: SparkSession, root: str) -> DataFrame:
    """Privileged commands per host, user, target user and command: runs and first/last time."""
    s = SL.sudo_rows(read_syslog(spark, root)).filter(F.col("parsed"))
    return s.groupBy("host", "user", "sudo_user", "command").agg(
        F.count(F.lit(1)).alias("runs"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def sudo_refusals(spark: SparkSession, root: str) -> DataFrame:
    """Refused sudo attempts (wrong password, not in sudoers, ...) per host, user and reason."""
    return SL.sudo_refusals(read_syslog(spark, root))


def noise_sink(spark: SparkSession, root: str) -> DataFrame:
    return SL.noise_rows(read_syslog(spark, root))


def raw_input_validation(spark: SparkSession, root: str) -> DataFrame:
    return SL.quarantine(read_syslog(spark, root))


def route_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return SL.route_by_priority(read_syslog(spark, root))


def parse_failure_report(spark: SparkSession, root: str) -> DataFrame:
    return SL.parse_failure_report(read_syslog(spark, root))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return ST.duplicate_lines(read_syslog(spark, root))


def reprocess_syslog_range(spark: SparkSession, root: str, first_date=None, last_date=None) -> DataFrame:
    """Ingest rows of the arrival days in [first_date, last_date]; by default the latest day."""
    raw = read_syslog(spark, root)
    if first_date is None or last_date is None:
        latest = as_utc(_bounds(raw)[1]).date()
        first_date = first_date or latest
        last_date = last_date or latest
    rows = SL.ingest_rows(raw.filter(in_utc_days("ts", first_date, last_date)))
    return rows.select(*S.INGEST_COLUMNS)


def log_template_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Shapes of log messages per program, with how often and where they occur."""
    return templates.template_catalog(read_syslog(spark, root))


def host_identity_map(spark: SparkSession, root: str) -> DataFrame:
    return ST.host_identity_map(read_syslog(spark, root))


def unparsable_hosts(spark: SparkSession, root: str) -> DataFrame:
    return ST.unparsable_hosts(read_syslog(spark, root))


def clock_skew_by_host(spark: SparkSession, root: str) -> DataFrame:
    return ST.clock_skew_by_host(read_syslog(spark, root))


def host_volume_anomaly(spark: SparkSession, root: str, z_min: float = 3.0) -> DataFrame:
    raw = read_syslog(spark, root)
    lo, hi = _bounds(raw)
    return ST.host_volume_anomaly(raw, lo, hi, z_min)


def log_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    return ST.log_volume_hourly(read_syslog(spark, root))


def facility_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    return ST.facility_severity_counts(read_syslog(spark, root))


def host_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.host_daily_rollup(read_syslog(spark, root), read_windows_events(spark, root))


def cross_platform_brute_force(spark: SparkSession, root: str) -> DataFrame:
    """Addresses failing both SSH and Windows logons within one UTC hour."""
    return reports.cross_platform_brute_force(_records(spark, root), read_windows_events(spark, root))


# ---------------------------------------------------------------------------
# SSH
# ---------------------------------------------------------------------------

def ssh_alerts_run(spark: SparkSession, root: str, run_at=None, **params) -> DataFrame:
    """One SSH rule run; by default the first scheduled run at or after the newest row."""
    raw = read_syslog(spark, root)
    if run_at is None:
        run_at = next_tick(_bounds(raw)[1])
    return ssh_alerts(SL.stored_syslog(raw), run_at=run_at, **{**SSH_DEFAULTS, **params})


def ssh_alerts_replay(spark: SparkSession, root: str, **params) -> DataFrame:
    return ssh_alerts(SL.stored_syslog(read_syslog(spark, root)), run_at=None, **{**SSH_DEFAULTS, **params})


def ssh_alert_stream_restart_gap(spark: SparkSession, root: str, delay: str = "1 minute") -> DataFrame:
    """SSH alerts that a stream emitted only after it was started again, and how late."""
    deliveries = read_input(spark, root, "syslog_deliveries")
    read = lateness.known_from(read_input(spark, root, "syslog_arrivals"), deliveries, "read_at")
    return lateness.restart_gaps(lateness.ssh_rows_known(SL.stored_syslog(read_syslog(spark, root)), read), deliveries, delay)


def ssh_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    return alert_episodes(ssh_alerts_replay(spark, root))


def failed_logins_by_user(spark: SparkSession, root: str) -> DataFrame:
    return SS.failed_logins_by_user(_records(spark, root))


def top_source_addresses(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return SS.top_source_addresses(_records(spark, root), k)


def distinct_sources_per_host(spark: SparkSession, root: str) -> DataFrame:
    return SS.distinct_sources_per_host(_records(spark, root))


def approx_distinct_sources_per_host(spark: SparkSession, root: str) -> DataFrame:
    return SS.approx_distinct_sources_per_host(_records(spark, root))


def approx_top_sources(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    return SS.heavy_sources(_records(spark, root), share)


def ssh_count_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return SS.ssh_count_percentiles(_records(spark, root))


def invalid_user_names(spark: SparkSession, root: str) -> DataFrame:
    return SS.invalid_user_names(_records(spark, root))


def accepted_login_inventory(spark: SparkSession, root: str) -> DataFrame:
    return SS.accepted_logins(_records(spark, root))


def new_source_for_user(spark: SparkSession, root: str) -> DataFrame:
    return SS.new_source_for_user(_records(spark, root))


def success_after_failures(spark: SparkSession, root: str, limit: int = 10, window: str = "10 minutes") -> DataFrame:
    return SS.success_after_failures(_records(spark, root), limit, window)


def sudo_after_break_in(spark: SparkSession, root: str, window: str = "60 minutes") -> DataFrame:
    """Privileged commands run on a host soon after a login that followed a burst of failures."""
    return reports.sudo_after_break_in(success_after_failures(spark, root), parse_sudo_fields(spark, root), window)


def compromise_reach(spark: SparkSession, root: str) -> DataFrame:
    """Hosts within reach of broken-into ones by later password logins, hop by hop."""
    records = _records(spark, root)
    logins = records.filter(F.col("authentication") == "successful")
    return reach.reached_hosts(SS.success_after_failures(records), logins, reach.address_owners(read_syslog(spark, root)))


def attack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """How far each SSH attack got: a login after its failures, a privileged command, a USB device."""
    kernel = SL.stored_syslog(read_syslog(spark, root)).filter((F.col("program") == "kernel") & F.col("message").contains("USB device number"))
    windows = WN.usb_events(ingest_windows_events(spark, root)).select(F.col("host.name").alias("host"), "ts")
    return attacks.attack_sequences(_records(spark, root), parse_sudo_fields(spark, root).select("host", "ts"), kernel.select("host", "ts"), windows)


def attacking_networks(spark: SparkSession, root: str) -> DataFrame:
    """Networks that send at least 1% of all failed logins, not counting smaller listed ones in them."""
    return networks.attacking_networks(_records(spark, root).filter(F.col("authentication") == "failure"))


def ssh_attempt_sessions(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    return SS.attempt_sessions(_records(spark, root), gap)


def source_profile_daily(spark: SparkSession, root: str) -> DataFrame:
    return SS.source_profile_daily(_records(spark, root))


def attack_campaign_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.connected_components(graph.failure_edges(_records(spark, root)))


def login_anomaly_model(spark: SparkSession, root: str, train_share: float = 0.7) -> DataFrame:
    """Score the logins of the last part of the history against profiles learned on the first part."""
    rec = _records(spark, root)
    lo, hi = _bounds(rec)
    lo, hi = as_utc(lo), as_utc(hi)
    cut = lo + (hi - lo) * train_share
    return anomaly.login_anomalies(rec, cut)


# ---------------------------------------------------------------------------
# Windows and USB
# ---------------------------------------------------------------------------

def _beats(spark: SparkSession, root: str, run_at=None) -> DataFrame:
    win = read_windows_events(spark, root)
    if run_at is None:
        run_at = WN.latest_ts(win)
    return WN.select_channels(win, run_at)


def ingest_windows_events(spark: SparkSession, root: str, run_at=None) -> DataFrame:
    return _beats(spark, root, run_at).select(*S.BEATS_COLUMNS)


def usb_alerts_run(spark: SparkSession, root: str, run_at=None, max_hosts: int = 10) -> DataFrame:
    """One USB rule run; by default the first minute tick at or after the newest event."""
    beats = _beats(spark, root)
    if run_at is None:
        run_at = ceil_datetime(WN.latest_ts(read_windows_events(spark, root)), MINUTE_US)
    return WN.usb_alerts(beats, run_at=run_at, max_hosts=max_hosts)


def usb_alerts_replay(spark: SparkSession, root: str, max_hosts: int = 10) -> DataFrame:
    return WN.usb_alerts(_beats(spark, root), run_at=None, max_hosts=max_hosts)


def usb_device_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return WN.usb_devices(read_windows_events(spark, root))


def windows_record_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Record numbers that a machine's channel gave out but that never reached the store."""
    return WN.record_gaps(read_windows_events(spark, root))


def windows_event_summary(spark: SparkSession, root: str) -> DataFrame:
    return WN.event_summary(read_windows_events(spark, root))


def windows_failed_logons(spark: SparkSession, root: str) -> DataFrame:
    """Windows failed logons (event 4625) per host, account, source address and day."""
    return WN.failed_logons(read_windows_events(spark, root))


def windows_shipping_delay(spark: SparkSession, root: str) -> DataFrame:
    """How late each Windows machine ships its events, and how many USB events the USB rule misses by it."""
    return WN.shipping_delay(read_windows_events(spark, root), read_win_arrivals(spark, root))


def dedup_win_events(spark: SparkSession, root: str) -> DataFrame:
    return WN.dedup_events(read_windows_events(spark, root))


# ---------------------------------------------------------------------------
# Availability
# ---------------------------------------------------------------------------

def availability_history(spark: SparkSession, root: str) -> DataFrame:
    return AV.incident_history(read_probes(spark, root))


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return feed.latest_view(read_alert_history(spark, root))


def _latest_incidents(spark: SparkSession, root: str) -> DataFrame:
    return feed.latest_view(feed.incident_versions(read_alert_history(spark, root)))


def _last_round(probes: DataFrame):
    return floor_datetime(_bounds(probes)[1], MINUTE_US)


def availability_step(spark: SparkSession, root: str, round_start=None) -> DataFrame:
    """One availability round; by default the minute of the latest check."""
    probes = read_probes(spark, root)
    if round_start is None:
        round_start = _last_round(probes)
    return AV.availability_step(probes, _latest_incidents(spark, root), round_start)


def availability_replay_rounds(spark: SparkSession, root: str) -> DataFrame:
    return AV.replay_rounds(read_probes(spark, root), _latest_incidents(spark, root))


def incident_latest_view(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root)


def apply_incident_updates(spark: SparkSession, root: str, round_start=None) -> DataFrame:
    probes = read_probes(spark, root)
    if round_start is None:
        round_start = _last_round(probes)
    latest = _latest_incidents(spark, root)
    incidents = latest.filter(F.col("rule") == "availability")
    changes = AV.availability_step(probes, latest, round_start)
    return AV.apply_changes(incidents, changes)


def open_incidents(spark: SparkSession, root: str) -> DataFrame:
    return feed.open_incidents(_latest_incidents(spark, root))


def incident_durations(spark: SparkSession, root: str) -> DataFrame:
    return AV.incident_durations(availability_history(spark, root))


def service_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    return AV.availability_daily(read_probes(spark, root))


def mean_time_to_resolve(spark: SparkSession, root: str) -> DataFrame:
    return AV.mean_time_to_resolve(availability_history(spark, root))


def flapping_services(spark: SparkSession, root: str, min_incidents: int = 3) -> DataFrame:
    return AV.flapping_services(availability_history(spark, root), min_incidents)


def concurrent_outages(spark: SparkSession, root: str, min_services: int = 2) -> DataFrame:
    probes = read_probes(spark, root)
    lo, hi = _bounds(probes)
    return AV.concurrent_outages(AV.incident_history(probes), lo, hi, min_services)


# ---------------------------------------------------------------------------
# Security feed
# ---------------------------------------------------------------------------

def security_feed(spark: SparkSession, root: str) -> DataFrame:
    raw = read_syslog(spark, root)
    return feed.security_feed(
        SL.sudo_rows(raw),
        ssh_alerts(SL.stored_syslog(raw), run_at=None, **SSH_DEFAULTS),
        WN.usb_alerts(_beats(spark, root), run_at=None),
        AV.incident_history(read_probes(spark, root)),
    )


def write_alerts_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """The feed rows that a write would append: ids not stored yet, one row per id."""
    return feed.not_yet_stored(security_feed(spark, root), read_alert_history(spark, root))


def export_alerts_json(spark: SparkSession, root: str) -> DataFrame:
    return feed.export_json(_latest(spark, root))


def alert_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return feed.alert_counts_daily(_latest(spark, root))


def run_all_rules_at(spark: SparkSession, root: str, run_at=None) -> DataFrame:
    """Every rule due at one tick, united by name; by default the tick after the newest row."""
    raw = read_syslog(spark, root)
    if run_at is None:
        run_at = next_tick(_bounds(raw)[1])
    run_at = as_utc(run_at)
    parts = []
    epoch_us = int(run_at.timestamp() * 1_000_000)
    if epoch_us % FIVE_MINUTES_US == 0:
        parts.append(ssh_alerts(SL.stored_syslog(raw), run_at=run_at, **SSH_DEFAULTS))
    parts.append(WN.usb_alerts(_beats(spark, root), run_at=run_at))
    import datetime as dt
    step = AV.availability_step(read_probes(spark, root), _latest(spark, root), run_at - dt.timedelta(minutes=1))
    parts.append(step.withColumn("rule", F.lit("availability")))
    cols = S.FEED_COLUMNS + ["change"]
    types = {f.name: f.dataType for f in S.ALERTS.fields}
    out = []
    for p in parts:
        out.append(p.select(*[(F.col(c) if c in p.columns else F.lit(None)).cast(types.get(c, "string")).alias(c)
                              for c in cols]))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result
