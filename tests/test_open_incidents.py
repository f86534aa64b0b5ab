"""The small table of open incidents agrees with the feed after every run, also when one is repeated or the table is lost."""

from __future__ import annotations

import random
import shutil

from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators import availability as AV, feed
from seclog.plans.jobs import stored_feed
from seclog.plans.open_incidents import COLUMNS, incident_rounds_job, open_incidents_at
from tests.helpers import at, probe_rows


def rows(df):
    return sorted(map(tuple, df.select(*COLUMNS).collect()))


def test_table_follows_the_rounds(spark, scratch):
    r = random.Random(6)
    # Made-up checks of four services over three hours; the last ones find two of them down.
    checks = [(at(minutes=m, seconds=r.randrange(60)), 4 * m + k, f"h{k}", 80, r.random() < 0.6) for m in range(180) for k in range(4) if r.random() < 0.4]
    checks += [(at(minutes=179, seconds=59), 5000 + k, f"h{k}", 80, k > 1) for k in range(4)]
    probes = probe_rows(spark, checks)
    old = [{"alert_id": f"old-{k}", "rule": "availability", "ts": at(hours=-k - 1), "host": host, "port": 80, "probe_id": -k, "message": "down", "resolved": False}
           for k, host in enumerate(["h0", "h0", "h9", "h0"])]
    history = spark.createDataFrame([tuple(row.get(c) for c in S.ALERT_COLUMNS) for row in old], S.ALERT_HISTORY)

    for hour in range(3):
        incident_rounds_job(spark, scratch, probes, at(hours=hour), at(hours=hour + 1), history)
        found = rows(open_incidents_at(spark, scratch, at(hours=hour + 1)))
        replay = AV.replay_rounds(probes.filter(F.col("ts") < F.lit(at(hours=hour + 1))), history)
        assert found == rows(replay.filter("NOT resolved"))
        assert found == rows(AV.open_incidents(feed.latest_view(stored_feed(spark, scratch, history))))
    assert {row[1] for row in found} == {"h0", "h1", "h9"}

    before = stored_feed(spark, scratch).count()
    incident_rounds_job(spark, scratch, probes, at(hours=2), at(hours=3), history)
    assert stored_feed(spark, scratch).count() == before and rows(open_incidents_at(spark, scratch, at(hours=3))) == found

    shutil.copytree(f"{scratch}/siem", f"{scratch}/lost/siem")
    for hour in (1, 2, 3):
        assert rows(open_incidents_at(spark, f"{scratch}/lost", at(hours=hour), history)) == rows(open_incidents_at(spark, scratch, at(hours=hour)))


def test_a_run_reads_no_feed_where_the_table_exists(spark, scratch):
    incident_rounds_job(spark, scratch, probe_rows(spark, [(at(minutes=1), 1, "h", 80, False)]), at(), at(hours=1))
    files = open_incidents_at(spark, scratch, at(hours=1)).inputFiles()
    assert files and all("/open_incident_rows/" in path for path in files)
