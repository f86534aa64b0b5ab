"""Attack campaigns: connected components of the host / attacking-address graph.

Vertices are host names and remote addresses (two kinds, so equal text of different
kinds are different vertices); an edge joins a failed record's host and address. Each
component is labelled by its smallest host name. Labels spread by alternating min-
aggregations over the (distinct) edge table: addresses take the smallest label of
their hosts, hosts the smallest label of their addresses, until nothing changes.
Each round also jumps one pointer (a host takes the label of the host its label names),
so long chains need logarithmically many rounds. Lineage is cut with ``checkpoint()`` in
every round, so a lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.session import checkpoint_root


def failure_edges(records: DataFrame) -> DataFrame:
    return (records.filter((F.col("authentication") == "failure") & (F.col("rhost") != ""))
            .select("host", "rhost").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, kind, component, size`` for a bipartite edge table ``host, rhost``.

    Labels only ever decrease, so the loop ends; it runs until no label changes.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.checkpoint(eager=True)
    host_label = e.select("host").distinct().withColumn("label", F.col("host")).checkpoint(eager=True)
    while True:
        addr_label = (e.join(host_label, "host").groupBy("rhost").agg(F.min("label").alias("label")))
        hop = (e.join(addr_label, "rhost").groupBy("host").agg(F.min("label").alias("cand"))
               .join(host_label, "host")
               .select("host", F.least("label", "cand").alias("label"), (F.col("cand") < F.col("label"))
                       .alias("_changed")))
        # Pointer jumping: a host also takes the label of the host its label names, which
        # halves the remaining distance on long chains.
        jump = hop.select(F.col("host").alias("label"), F.col("label").alias("_via"))
        new_host = (hop.join(jump, "label", "left")
                    .select("host", F.least("label", F.coalesce("_via", "label")).alias("label"),
                            (F.col("_changed") | (F.coalesce("_via", "label") < F.col("label"))).alias("_changed"))
                    .checkpoint(eager=True))
        changed = new_host.filter("_changed").limit(1).count()
        host_label = new_host.drop("_changed")
        if changed == 0:
            break
    addr_label = e.join(host_label, "host").groupBy("rhost").agg(F.min("label").alias("label"))
    vertices = (host_label.select(F.col("host").alias("vertex"), F.lit("host").alias("kind"), "label")
                .unionByName(addr_label.select(F.col("rhost").alias("vertex"), F.lit("rhost").alias("kind"), "label")))
    sizes = vertices.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (vertices.join(sizes, "label")
            .select("vertex", "kind", F.col("label").alias("component"), "size"))
