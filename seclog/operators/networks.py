"""Networks behind failed logins, from single addresses to large ranges.

Addresses are compared by value: each becomes a string of hex digits, of which a network is a
prefix. Records are counted per address first; the levels then work on counts only, from the
smallest networks up. Whatever a listed network explains is not passed on to the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog.operators.common import union_all
from seclog.session import checkpoint_root

OCTET = r"0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
IPV4 = rf"{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}$"
#: Prefix lengths in hex digits, smallest networks first.
LEVELS = {4: (8, 6, 4, 2), 6: (32, 16, 12, 8)}


def _octets(address: Column) -> Column:
    """The IPv4 address at the end of a text as 8 hex digits."""
    return F.concat(*(F.lpad(F.lower(F.hex(F.regexp_extract(address, IPV4, k).cast("long"))), 2, "0") for k in range(1, 5)))


def ipv4_digits(address: Column) -> Column:
    """8 hex digits of an IPv4 address in dotted decimals, else NULL; octets may have leading zeros."""
    return F.when(address.rlike(f"^{IPV4}"), _octets(address))


def ipv6_digits(address: Column) -> Column:
    """32 hex digits of an IPv6 address in any spelling, else NULL."""
    tail = _octets(address)
    plain = F.when(address.rlike(f":{IPV4}"), F.concat(F.regexp_replace(address, IPV4, ""), F.substring(tail, 1, 4), F.lit(":"), F.substring(tail, 5, 4))).otherwise(address)
    halves = F.split(F.lower(plain), "::", -1)

    def groups(half: Column) -> Column:
        return F.when(half == "", F.array().cast("array<string>")).otherwise(F.split(half, ":", -1))

    left, right = groups(F.get(halves, F.lit(0))), groups(F.coalesce(F.get(halves, F.lit(1)), F.lit("")))
    n = F.size(left) + F.size(right)
    valid = F.forall(F.concat(left, right), lambda g: g.rlike("^[0-9a-f]{1,4}$")) & (
        ((F.size(halves) == 1) & (n == 8)) | ((F.size(halves) == 2) & (n < 8)))
    return F.when(valid, F.array_join(F.transform(F.concat(left, F.array_repeat(F.lit("0"), F.lit(8) - n), right), lambda g: F.lpad(g, 4, "0")), ""))


def network_name(family: int, digits: Column, length: int) -> Column:
    """The network's first address, '/' and the prefix length in bits."""
    if family == 4:
        whole = F.rpad(digits, 8, "0")
        parts = [F.conv(F.substring(whole, at, 2), 16, 10) for at in range(1, 9, 2)]
    else:
        whole = F.rpad(digits, 32, "0")
        parts = [F.substring(whole, at, 4) for at in range(1, 33, 4)]
    return F.concat(F.concat_ws("." if family == 4 else ":", *parts), F.lit(f"/{4 * length}"))


def attacking_networks(failures: DataFrame, percent: int = 1) -> DataFrame:
    """``network, records, own_records, sources`` of networks that send ``percent`` of all failures by themselves.

    ``own_records`` are those in no smaller listed network; ``sources`` counts distinct addresses.
    Rows whose ``rhost`` is no valid address are left out.
    """
    checkpoint_root(failures.sparkSession)
    spelled = failures.groupBy("rhost").agg(F.count(F.lit(1)).alias("n")).select("n", ipv4_digits(F.col("rhost")).alias("v4"), "rhost")
    named = spelled.select("n", F.when(F.col("v4").isNotNull(), 4).otherwise(6).alias("family"), F.coalesce("v4", ipv6_digits(F.col("rhost"))).alias("digits"))
    addresses = named.filter(F.col("digits").isNotNull()).groupBy("family", "digits").agg(F.sum("n").alias("records")).checkpoint()
    total = addresses.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    listed = []
    for family, lengths in LEVELS.items():
        level = addresses.filter(F.col("family") == family).select("digits", "records", F.col("records").alias("own_records"), F.lit(1).cast("long").alias("sources"))
        for length in lengths:
            if length < lengths[0]:
                level = level.groupBy(F.substring("digits", 1, length).alias("digits")).agg(*(F.sum(c).alias(c) for c in ("records", "own_records", "sources")))
            heavy = (F.col("own_records") > 0) & (F.col("own_records") * 100 >= percent * total)
            listed.append(level.filter(heavy).select(network_name(family, F.col("digits"), length).alias("network"), "records", "own_records", "sources"))
            level = level.withColumn("own_records", F.when(heavy, 0).otherwise(F.col("own_records")))
    return union_all(listed)
