"""Physical plans: batch queries stay in the JVM, rule runs prune partitions and push filters."""

from __future__ import annotations

import datetime as dt
import inspect
import re

import pytest

from seclog import schemas as S
from seclog.plans import jobs
from seclog.plans import queries as Q
from seclog.operators.ssh import ssh_alerts

BATCH = [n for n, f in inspect.getmembers(Q, inspect.isfunction)
         if f.__module__ == Q.__name__ and not n.startswith("_")]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_batch_plan_has_no_python(spark, data_dir, name):
    plan = plan_of(getattr(Q, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(p in plan for p in PYTHON_NODES), name


def test_rule_run_prunes_days_and_pushes_time_filter(spark, data_dir, scratch):
    raw = spark.read.schema(S.RAW_SYSLOG).parquet(f"{data_dir}/sf0.001/raw_syslog.parquet")
    jobs.ingest_syslog_job(raw, scratch, "ingest-1")
    run_at = dt.datetime(2026, 3, 4, 12, 0, tzinfo=dt.timezone.utc)
    since = run_at - dt.timedelta(minutes=10)
    df = ssh_alerts(jobs.stored_syslog_rows(spark, scratch, since, run_at), run_at=run_at)
    plan = plan_of(df)
    assert re.search(r"PartitionFilters: \[[^\n]*isnotnull\(event_date", plan)
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts" in plan
    assert "ReadSchema: struct<ts:timestamp,sender_ip:string,message:string>" in plan


def test_replay_is_one_scan_with_partial_aggregation(spark, data_dir):
    plan = plan_of(Q.ssh_alerts_replay(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan") == 1
    assert "partial_count" in plan and "WindowGroupLimit" in plan


def test_broadcast_only_for_one_row_total(spark, data_dir):
    plan = plan_of(Q.approx_top_sources(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
