"""Repair of stored SSH and USB alerts after rows arrived late.

A scheduled run counts what has arrived by then. When more comes in, only the runs whose window
holds such rows can have another result, so only these are repeated, over the days they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.functions.timecols import duration_us, micros, utc_day
from seclog.operators import syslog as SL
from seclog.operators.ssh import SSH_DEFAULTS, counted_rows, rank_connections, runs_covering
from seclog.operators.windows import rank_usb_hosts, usb_events
from seclog.session import checkpoint_root
from seclog.sources import store as ST
from seclog.sources.tables import read_table

WINDOWS = {"ssh": (duration_us(SSH_DEFAULTS["window"]), duration_us(SSH_DEFAULTS["every"])), "usb": (duration_us("1 minute"),) * 2}


def missed_runs(rows: DataFrame, rule: str) -> DataFrame:
    """``rule, ts`` of scheduled runs whose window holds a row that came after them (``known_at``), or never before now."""
    runs = rows.select("known_at", F.explode(runs_covering(F.col("ts"), *WINDOWS[rule])).alias("ts"))
    return runs.filter(F.col("known_at").isNull() | (F.col("known_at") > F.col("ts"))).select(F.lit(rule).alias("rule"), "ts").distinct()


def _days(times: DataFrame) -> list:
    """UTC days of a column ``ts``: as many as the calendar has, however many rows there are."""
    return [r[0] for r in times.select(utc_day("ts")).distinct().collect()]


def _in_runs(rows: DataFrame, runs: DataFrame, rule: str) -> DataFrame:
    """``rows`` with each repeated ``run_at`` whose window holds them."""
    of_rule = runs.filter(F.col("rule") == rule).select(F.col("ts").alias("run_at"))
    return rows.withColumn("run_at", F.explode(runs_covering(F.col("ts"), *WINDOWS[rule]))).join(of_rule, "run_at", "left_semi")


def repeated_alerts(spark: SparkSession, store: str, runs: DataFrame) -> DataFrame:
    """SSH and USB alerts of the given runs, from the stored days that their windows touch."""
    def stored(name: str, schema, rule: str) -> DataFrame:
        of_rule = runs.filter(F.col("rule") == rule)
        first = F.timestamp_micros(micros("ts") - F.lit(WINDOWS[rule][0] - 1))
        return read_table(spark, store, name, schema).filter(F.col("event_date").isin(_days(of_rule.unionByName(of_rule.withColumn("ts", first)))))

    lines = SL.parse_header(stored("syslog", S.INGEST_ROWS, "ssh").select("ts", "sender_ip", "message", F.lit("syslog").alias("type")))
    ssh = rank_connections(_in_runs(counted_rows(lines), runs, "ssh"), *(SSH_DEFAULTS[k] for k in ("limit", "max_hosts", "max_sources")))
    events = _in_runs(usb_events(stored("beats", S.WIN_EVENTS, "usb")), runs, "usb")
    usb = rank_usb_hosts(events.groupBy("run_at", F.col("host.name").alias("host")).agg(F.count(F.lit(1)).alias("n")))
    return ssh.unionByName(usb, allowMissingColumns=True)


def repair_alerts_job(spark: SparkSession, store: str, lines: DataFrame, events: DataFrame, batch_id: str) -> None:
    """Bring the alerts in ``siem`` to what a replay over all stored rows gives.

    ``lines`` and ``events`` (``ts, known_at``) are syslog rows and USB events that are stored by
    now, with the time at which the scheduled runs could first see them. New alerts get ``change`` 'added',
    those that are stored with other numbers 'changed'; alerts that no longer hold are withdrawn.
    Days without a difference are not written, so a second repair does nothing.
    """
    checkpoint_root(spark)
    runs = missed_runs(lines, "ssh").unionByName(missed_runs(events, "usb")).checkpoint()
    again = repeated_alerts(spark, store, runs).withColumn("event_date", utc_day("ts")).checkpoint()
    value = F.struct("count", "connections")

    def compared(rows: DataFrame, how: str) -> DataFrame:
        old = rows.join(runs, ["rule", "ts"], "left_semi").select("alert_id", value.alias("before"), F.struct(*rows.columns).alias("old"))
        return again.withColumn("after", value).join(old, "alert_id", how)

    stored = read_table(spark, store, ST.SIEM_RULES, S.SIEM).filter(F.col("event_date").isin(_days(runs)))
    differing = compared(stored, "full_outer").filter(~F.col("before").eqNullSafe(F.col("after")))
    days = _days(differing.select(F.coalesce("ts", "old.ts").alias("ts")))

    def revise(rows: DataFrame) -> DataFrame:
        both = compared(rows, "left").filter(F.col("event_date").isin(days))
        same = F.col("before").eqNullSafe(F.col("after"))
        change = F.when(F.col("before").isNull(), "added").otherwise("changed")
        return (rows.join(runs, ["rule", "ts"], "left_anti").unionByName(both.filter(same).select("old.*"))
                .unionByName(both.filter(~same).select(*again.columns, change.alias("change")), allowMissingColumns=True))

    if days:
        ST.revise_days(spark, store, ST.SIEM_RULES, S.SIEM, days, revise, batch_id)
