"""Which hosts an intruder could have reached from broken-into ones, by later logins.

A login on a host comes from an address, and an address belongs to the hosts whose lines it sends.
The search keeps the earliest time at which each host is reached. Every round follows only the
hosts whose time has just become earlier, so it ends when no login reaches a host any sooner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.operators.syslog import parse_header
from seclog.session import checkpoint_root


def address_owners(raw: DataFrame) -> DataFrame:
    """``rhost, owner``: every host that lines sent from an address name; a relay's address has many."""
    return parse_header(raw).filter("header_ok").select(F.col("sender_ip").alias("rhost"), F.col("host_name").alias("owner")).distinct()


def reached_hosts(break_ins: DataFrame, logins: DataFrame, owners: DataFrame) -> DataFrame:
    """``host, reached_ts, seed, from_host`` for every host within reach of ``break_ins`` (``host, ts``).

    A login (``host, rhost, ts``) reaches its host if its address belongs to a host that was
    reached before. ``from_host`` is the first such host by name for the login that came first; it
    is NULL where a break-in itself came first. Logins from addresses that belong to no host, which
    are most of an attacked network's, are left out before the search.
    """
    checkpoint_root(logins.sparkSession)
    owners = owners.checkpoint()
    steps = logins.select("host", "rhost", "ts").join(owners.select("rhost").distinct(), "rhost", "left_semi").distinct().checkpoint()
    seeds = break_ins.groupBy("host").agg(F.min("ts").alias("seed_ts")).checkpoint()
    reached = changed = seeds.select("host", F.col("seed_ts").alias("reached_ts"))
    while not changed.isEmpty():
        since = owners.join(changed.select(F.col("host").alias("owner"), "reached_ts"), "owner").groupBy("rhost").agg(F.min("reached_ts").alias("since"))
        found = steps.join(since, "rhost").filter("ts > since").groupBy("host").agg(F.min("ts").alias("found_ts"))
        changed = (found.join(reached, "host", "left").filter("reached_ts IS NULL OR found_ts < reached_ts")
                   .select("host", F.col("found_ts").alias("reached_ts")).checkpoint())
        reached = reached.join(changed.select("host"), "host", "left_anti").unionByName(changed).checkpoint()
    before = owners.join(reached.select(F.col("host").alias("owner"), F.col("reached_ts").alias("since")), "owner")
    first = (steps.join(reached.withColumnRenamed("reached_ts", "ts"), ["host", "ts"]).join(before, "rhost")
             .filter("since < ts").groupBy("host").agg(F.min("owner").alias("from_host")))
    own = F.col("seed_ts").isNotNull() & (F.col("seed_ts") == F.col("reached_ts"))
    return reached.join(seeds, "host", "left").join(first, "host", "left").select(
        "host", "reached_ts", F.col("seed_ts").isNotNull().alias("seed"), F.when(~own, F.col("from_host")).alias("from_host"))
