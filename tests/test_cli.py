"""The command line runs the storing jobs end to end on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.__main__ import main
from seclog.sources.tables import read_table


def test_ingest_tick_replay_export(spark, data_dir, scratch):
    root, store = f"{data_dir}/sf0.01", f"{scratch}/store"
    assert main(["ingest", "--input", root, "--store", store, "--batch", "b1"], spark) == 0
    assert read_table(spark, store, "syslog", S.INGEST_ROWS).count() > 0
    assert main(["tick", "--input", root, "--store", store, "--at", "2026-03-04T12:00:00Z"], spark) == 0
    assert main(["replay", "--store", store, "--batch", "r1"], spark) == 0
    assert main(["replay", "--store", store, "--batch", "r2"], spark) == 0
    siem = read_table(spark, store, "siem", S.SIEM)
    assert siem.filter(F.col("batch_id").startswith("r2")).count() == 0
    n = read_table(spark, store, "syslog", S.INGEST_ROWS).count()
    assert main(["compact", "--store", store, "--name", "syslog", "--first", "2026-03-02", "--last", "2026-03-08",
                 "--batch", "c1"], spark) == 0
    syslog = read_table(spark, store, "syslog", S.INGEST_ROWS)
    assert syslog.count() == n and {r["batch_id"].split("~")[0] for r in syslog.select("batch_id").distinct().collect()} == {"c1"}
    assert main(["export", "--input", root, "--out", f"{scratch}/json"], spark) == 0
    assert spark.read.text(f"{scratch}/json").count() > 0
    assert main(["query", "--input", root, "--name", "sudo_audit", "--out", f"{scratch}/q"], spark) == 0
    assert spark.read.parquet(f"{scratch}/q").count() > 0
