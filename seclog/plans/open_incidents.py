"""A small table of open incidents, kept up to date by the rounds of the availability rule.

The feed keeps every version of every alert, so finding the open incidents in it means reading all
of it. Each run here starts from the table that the run before left and stores a new one beside it.
A run that is repeated starts from the same table again, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seclog import schemas as S
from seclog.functions.timecols import as_utc, floor_datetime
from seclog.operators import availability as AV, feed
from seclog.plans.jobs import stored_feed
from seclog.session import checkpoint_root, run_folder
from seclog.sources import store as ST
from seclog.sources.tables import path_exists, read_alert_history, read_probes

COLUMNS = ["alert_id", "host", "port", "probe_id", "ts", "message"]
OPEN = T.StructType([S.ALERTS[c] for c in COLUMNS])
POINTER = T.StructType([T.StructField("written", T.LongType()), T.StructField("path", T.StringType())])
DAY_US = 24 * 3600 * 1_000_000


def _pointer(store: str, at: dt.datetime) -> str:
    return f"{store}/open_incidents/{as_utc(at):%Y%m%dT%H%M%S}"


def keep_open_incidents(incidents: DataFrame, store: str, at: dt.datetime) -> None:
    """Store the incidents open at ``at``; they are found once the small file that names them is complete."""
    path = f"{store}/open_incident_rows/{uuid.uuid4().hex}"
    incidents.select(*COLUMNS).write.parquet(path)
    incidents.sparkSession.createDataFrame([(time.time_ns(), path)], POINTER).coalesce(1).write.mode("append").parquet(_pointer(store, at))


def open_incidents_at(spark: SparkSession, store: str, at: dt.datetime, history: DataFrame | None = None) -> DataFrame:
    """Incidents open at ``at``: the stored table, or, where there is none, what the feed says.

    The feed is ``history``, if given, and all versions in ``siem`` that were made before ``at``.
    """
    if path_exists(spark, _pointer(store, at)):
        path = spark.read.schema(POINTER).parquet(_pointer(store, at)).agg(F.max_by("path", "written")).first()[0]
        return spark.read.schema(OPEN).parquet(path)
    versions = stored_feed(spark, store, rule="availability").filter(F.coalesce("resolved_time", "ts") < F.lit(as_utc(at)))
    if history is not None:
        versions = feed.incident_versions(history).select(*versions.columns).unionByName(versions)
    return AV.open_incidents(feed.latest_view(versions)).select(*COLUMNS)


def incident_rounds_job(spark: SparkSession, store: str, probes: DataFrame, start: dt.datetime, end: dt.datetime,
                        history: DataFrame | None = None) -> None:
    """Run the availability rounds from ``start`` until ``end``, both whole minutes, on the open incidents alone.

    Appends opened and resolved versions to ``siem`` and leaves the incidents open at ``end``, where the next run starts.
    """
    checkpoint_root(spark)
    start, end = as_utc(start), as_utc(end)
    before = open_incidents_at(spark, store, start, history).checkpoint()
    known = before.withColumns({"rule": F.lit("availability"), "resolved": F.lit(False), "resolved_time": F.lit(None).cast("timestamp")})
    after = AV.replay_rounds(probes.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))), known).checkpoint()
    opened = after.join(before.select("alert_id"), "alert_id", "left_anti").withColumns(
        {"resolved": F.lit(False), "resolved_time": F.lit(None).cast("timestamp"), "change": F.lit("open")})
    versions = opened.unionByName(after.filter("resolved").withColumn("change", F.lit("resolve")))
    ST.write_batch(versions.withColumn("rule", F.lit("availability")), store, ST.SIEM_RULES, f"incident-rounds-{start:%Y%m%dT%H%M}")
    keep_open_incidents(after.filter(~F.col("resolved")), store, end)


def open_incident_table(spark: SparkSession, root: str) -> DataFrame:
    """Incidents open after all rounds over the checks, which are run a day at a time from the stored history on."""
    store = f"{run_folder(spark, 'open-incidents')}/store"
    probes, history = read_probes(spark, root), read_alert_history(spark, root)
    first, last = probes.agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        return open_incidents_at(spark, store, dt.datetime(1970, 1, 1), history)
    day, last = floor_datetime(first, DAY_US), as_utc(last)
    while as_utc(day) <= last:
        incident_rounds_job(spark, store, probes, day, day + dt.timedelta(days=1), history)
        day += dt.timedelta(days=1)
    return open_incidents_at(spark, store, day)
