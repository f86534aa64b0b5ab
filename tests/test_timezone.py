"""Results are the same whatever the session time zone: days, hours and texts are UTC."""

from __future__ import annotations

import pytest

from seclog.plans import queries as Q
from tests.compare import same_rows, spark_rows

NAMES = ["ingest_syslog", "log_volume_hourly", "clock_skew_by_host", "ssh_alerts_replay", "export_alerts_json",
         "availability_history", "windows_event_summary", "usb_alerts_replay", "ingest_windows_events",
         "facility_severity_counts", "alert_counts_daily", "host_volume_anomaly"]


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_in_another_time_zone(spark, data_dir, name):
    root = f"{data_dir}/odd"
    _, utc = spark_rows(getattr(Q, name)(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        _, other = spark_rows(getattr(Q, name)(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert same_rows(utc, other)
