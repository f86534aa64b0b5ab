"""Writers of the stored tables: partitioned appends, idempotent alert writes, replaced days.

Layout: ``<store>/<table>/event_date=<day>/batch_id=<writer and run>/part-*.parquet``.
A batch rewrites only its own ``batch_id`` partitions, so a retried batch replaces its
output instead of duplicating it; alert writes skip ids that are already stored.

Whole days are replaced by a switch: the new files are written beside the old ones, and then one
small file in ``<store>/_merged`` says which batches they stand for. Readers follow that file, so
a day always has either its old rows or its new ones, wherever the job stops. Nothing is deleted:
``replaced_batches`` lists what no reader needs any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seclog import schemas as S
from seclog.functions.timecols import utc_day
from seclog.sources.tables import SWITCHED, SWITCHES, merged_path, read_switches, read_table


# The siem table has one more partition level: who wrote the rows. Ingest writes sudo
# lines, rules write alerts; reprocessing a date range replaces only the ingest part.
SIEM_INGEST = "siem/source=ingest"
SIEM_RULES = "siem/source=rules"

WRITTEN_BY = T.StructField("written_by", T.StringType())


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def write_batch(df: DataFrame, store: str, name: str, batch_id: str) -> None:
    """Write one batch, replacing whatever an earlier attempt of the same batch wrote.

    Days in which the batch has since been replaced (see ``replace_dates``) are skipped. Every row
    keeps the batch's name in ``written_by``, also when its day is compacted later.
    """
    out = df
    if "event_date" not in out.columns:
        out = out.withColumn("event_date", utc_day("ts"))
    merged = read_switches(df.sparkSession, store, name).filter(F.col("merged_id") == batch_id)
    days = [r["day"] for r in merged.select("day").distinct().collect()]
    if days:
        out = out.filter(~F.col("event_date").isin(days))
    out = out.withColumn("written_by", F.lit(batch_id)).withColumn("batch_id", F.lit(batch_id))
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "batch_id")
        .parquet(table_path(store, name)))


def replaced_batches(spark: SparkSession, store: str, name: str) -> DataFrame:
    """``day, merged_id``: stored batches of which no reader needs that day's files any more."""
    return read_switches(spark, store, name).where("merged_id IS NOT NULL").select("day", "merged_id").distinct()


def replace_dates(df: DataFrame, store: str, name: str, batch_id: str, dates: list) -> None:
    """Let the rows of ``df`` stand for everything stored for the given days.

    Days outside the list are left untouched, and a day with no rows left ends up empty. If the
    job stops before its last step, the old rows stay valid and a rerun starts afresh. A late
    retry of a replaced batch does not store its rows a second time.
    """
    stored = read_table(df.sparkSession, store, name, T.StructType([])).filter(F.col("event_date").isin(dates))
    _switch_days(df, store, name, batch_id, dates, _batches_of(stored))


def _batches_of(table: DataFrame) -> list:
    return [tuple(r) for r in table.select("event_date", "batch_id").distinct().collect()]


def _switch_days(df: DataFrame, store: str, name: str, batch_id: str, dates: list, old: list) -> None:
    """Write the new rows where readers do not look yet, then name them in place of the ``old`` batches."""
    new = f"{batch_id}{SWITCHED}{uuid.uuid4().hex[:12]}"
    rows = df.filter(F.col("event_date").isin(dates))
    if "written_by" not in df.columns:
        rows = rows.withColumn("written_by", F.lit(batch_id))
    rows.withColumn("batch_id", F.lit(new)).write.mode("append").partitionBy("event_date", "batch_id").parquet(table_path(store, name))
    record_switch(df.sparkSession, store, name, [(day, None, new) for day in dates] + [(day, batch, new) for day, batch in old])


def record_switch(spark: SparkSession, store: str, name: str, rows: list) -> None:
    """Append one file to the list that readers follow; it appears as a whole or not at all."""
    spark.createDataFrame(rows, SWITCHES).coalesce(1).write.mode("append").parquet(merged_path(store, name))


def stored_alert_ids(spark: SparkSession, store: str, day=None) -> DataFrame:
    """Ids of all stored alerts, or of those of one day (an alert's id contains its time)."""
    siem = read_table(spark, store, "siem", S.SIEM)
    if day is not None:
        siem = siem.filter(F.col("event_date") == F.lit(day))
    return siem.select("alert_id").where(F.col("alert_id").isNotNull())


def new_alerts(alerts: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Alerts whose id is not stored yet, one row per id."""
    return alerts.join(known_ids.distinct(), "alert_id", "left_anti").dropDuplicates(["alert_id"])


def append_alerts(alerts: DataFrame, store: str, batch_id: str, known_ids: DataFrame | None = None) -> DataFrame:
    """Append alerts to ``siem`` exactly once; no new rows, no write.

    Returns the appended rows. A second run with the same alerts appends nothing, since
    every id is then already stored.
    """
    spark = alerts.sparkSession
    known = known_ids if known_ids is not None else stored_alert_ids(spark, store)
    fresh = new_alerts(alerts, known).persist(StorageLevel.MEMORY_AND_DISK)
    if not fresh.isEmpty():
        write_batch(fresh, store, SIEM_RULES, batch_id)
    return fresh


def compact_days(spark: SparkSession, store: str, name: str, schema, dates: list, batch_id: str) -> None:
    """Rewrite each listed day as one batch of files of an even, useful size, unless it is one already.

    Rules and streams leave one batch folder per run or micro-batch. Rows are unchanged; only their
    files and batch folder change. Batches that arrive meanwhile stay as they are. ``siem`` is
    compacted by writer: name ``siem/source=ingest`` or ``siem/source=rules``.
    """
    columns = [f for f in schema.fields if f.name not in ("event_date", "batch_id", "source", "written_by")]
    table = read_table(spark, store, name, T.StructType([*columns, WRITTEN_BY])).filter(F.col("event_date").isin(dates))
    batches = _batches_of(table)
    of_day = {day: [batch for d, batch in batches if d == day] for day in dates}
    days = [day for day, found in of_day.items() if len(found) > 1 or any(SWITCHED not in batch for batch in found)]
    if days:
        rows = table.filter(F.col("event_date").isin(days)).withColumn("written_by", F.coalesce("written_by", "batch_id")).drop("batch_id")
        _switch_days(rows.hint("rebalance", F.col("event_date")), store, name, batch_id, days, [b for b in batches if b[0] in days])


def revise_days(spark: SparkSession, store: str, name: str, schema, dates: list, revise: Callable[[DataFrame], DataFrame], batch_id: str) -> None:
    """Let ``revise(rows)`` stand for the stored rows of the given days, of which it gets all columns of ``schema``.

    Batches that arrive meanwhile stay as they are. Rows that ``revise`` adds need no ``written_by``.
    """
    columns = [f for f in schema.fields if f.name not in ("event_date", "batch_id", "source", "written_by")]
    table = read_table(spark, store, name, T.StructType([*columns, WRITTEN_BY])).filter(F.col("event_date").isin(dates))
    rows = revise(table.withColumn("written_by", F.coalesce("written_by", "batch_id")).drop("batch_id"))
    _switch_days(rows.withColumn("written_by", F.coalesce("written_by", F.lit(batch_id))), store, name, batch_id, dates, _batches_of(table))
