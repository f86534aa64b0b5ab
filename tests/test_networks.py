"""Networks behind failed logins, against a plain count with Python's address module."""

from __future__ import annotations

import ipaddress
import random
from collections import Counter

from pyspark.sql import functions as F

from seclog.operators.networks import attacking_networks, ipv4_digits, ipv6_digits


def plain_networks(addresses: list, percent: int = 1) -> dict:
    found = {}
    for version, lengths in ((4, (32, 24, 16, 8)), (6, (128, 64, 48, 32))):
        whole = Counter(a for a in addresses if a.version == version)
        rest = Counter(whole)
        for length in lengths:
            own = Counter()
            for a, n in rest.items():
                own[ipaddress.ip_network((a, length), strict=False)] += n
            for network, n in own.items():
                if n * 100 >= percent * len(addresses):
                    inside = [k for a, k in whole.items() if a in network]
                    found[f"{network.network_address.exploded}/{length}"] = (sum(inside), n, len(inside))
                    rest = Counter({a: k for a, k in rest.items() if a not in network})
    return found


def test_networks_equal_a_plain_count(spark):
    r = random.Random(2)
    texts = [f"10.{r.randrange(3)}.{r.choice([7, r.randrange(256)])}.{r.randrange(256)}" for _ in range(1500)]
    texts += [f"{r.randrange(1, 200)}.1.1.1" for _ in range(700)] + ["192.0.2.9"] * 60
    texts += [f"2001:db8:{r.randrange(4):x}:{r.randrange(3):x}::{r.randrange(1 << 16):x}" for _ in range(700)] + ["2001:DB8::1"] * 40
    failures = spark.createDataFrame([(t,) for t in [*texts, "", "host.example", None]], "rhost string")
    found = {row[0]: tuple(row)[1:] for row in attacking_networks(failures).collect()}
    assert found == plain_networks([ipaddress.ip_address(t) for t in texts])
    assert attacking_networks(failures.limit(0)).count() == 0


def test_spellings_of_addresses(spark):
    valid = ["::", "::1", "1::", "1:2:3:4:5:6:7:8", "fe80::A:0b", "1:2:3:4:5:6:7::", "::ffff:192.0.2.1", "1:2:3:4:5:6:192.0.2.1", "64:ff9b::10.0.0.255"]
    invalid = ["", ":", ":::", "1", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "1::2::3", "1:2:3:4::5:6:7:8", "12345::", "g::", "::1%eth0", "1:", ":1", "::256.1.1.1", "1.2.3.4::"]
    rows = spark.createDataFrame([(t,) for t in valid + invalid], "a string").select("a", ipv6_digits(F.col("a"))).collect()
    assert dict(map(tuple, rows)) == {t: ipaddress.ip_address(t).packed.hex() if t in valid else None for t in valid + invalid}
    rows = spark.createDataFrame([(t,) for t in ("010.1.002.255", "0.0.0.0", "1.2.3", "1.2.3.256", "1.2.3.4.5", " 1.2.3.4", "a1.2.3.4")], "a string")
    assert [r[0] for r in rows.select(ipv4_digits(F.col("a"))).collect()] == ["0a0102ff", "00000000", None, None, None, None, None]
