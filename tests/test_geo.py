"""Address parsing, block validation and longest-prefix lookups (blocks and addresses are
made up for the test)."""

import ipaddress
import random

from pyspark.sql import functions as F

from eventide.functions.ipaddr import format_ipv4, with_address, with_ipv6_text
from eventide.operators import geo as G

BLOCKS = [("192.0.2.0/25", "XA", "Alpha"), ("198.18.0.0/15", "XB", None), ("2001:db8::/32", "XC", "Gamma"),
          ("198.18.7.0/24", "XD", "Delta"), ("10.0.0.0/33", "XE", "Bad"), ("256.1.0.0/16", "XF", None),
          ("10.0.0.1/8", "XG", None), ("unassigned", None, None)]


def blocks(spark):
    return spark.createDataFrame(BLOCKS, "network string, country_iso string, city string")


def test_block_validation_and_bounds(spark):
    valid, invalid = G.load_blocks(blocks(spark))
    got = {r.network: (r.version, r.prefix_len, r.first_ip, r.last_ip) for r in valid.collect()}
    assert got == {"192.0.2.0/25": (4, 25, "192.0.2.0", "192.0.2.127"),
                   "198.18.0.0/15": (4, 15, "198.18.0.0", "198.19.255.255"),
                   "2001:db8::/32": (6, 32, "2001:db8::", "2001:db8:ffff:ffff:ffff:ffff:ffff:ffff"),
                   "198.18.7.0/24": (4, 24, "198.18.7.0", "198.18.7.255")}
    assert {r.network for r in invalid.collect()} == {"10.0.0.0/33", "256.1.0.0/16", "10.0.0.1/8", "unassigned"}


def test_longest_prefix_lookup(spark):
    valid, _ = G.load_blocks(blocks(spark))
    texts = ["192.0.2.0", "192.0.2.127", "192.0.2.128", "198.18.0.1", "198.19.255.255", "198.18.7.9",
             "2001:db8::1", "2001:DB8:0::2", "999.1.1.1", "-", ""]
    addrs = spark.createDataFrame([(t,) for t in texts] + [(None,)], "ip string")
    got = {r.ip: (r.is_address, r.country_iso, r.city) for r in G.lookup(addrs, "ip", valid).collect()}
    assert got["192.0.2.0"] == (True, "XA", "Alpha") and got["192.0.2.127"] == (True, "XA", "Alpha")
    assert got["192.0.2.128"] == (True, None, None)
    assert got["198.18.0.1"] == (True, "XB", None) and got["198.19.255.255"] == (True, "XB", None)
    assert got["198.18.7.9"] == (True, "XD", "Delta")
    assert got["2001:db8::1"] == (True, "XC", "Gamma") and got["2001:DB8:0::2"] == (True, "XC", "Gamma")
    assert got["999.1.1.1"][0] is False and got["-"][0] is False and got[""][0] is False


def test_address_text_round_trip_against_python(spark):
    rng = random.Random(11)
    texts = ["::", "::1", "1::", "::ffff:1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1:0:0:2:0:0:0:3", "0:0:1:0:0:0:1:0",
             "1:2:3:4:5:6:7::", "1:::2", "1:2:3:4:5:6:7:8:9", "12345::", "01.2.3.4", "1.2.3"]
    for _ in range(200):
        value = rng.getrandbits(128) & ~((1 << rng.choice([0, 16, 48, 80])) - 1)
        texts += [str(ipaddress.IPv6Address(value)), ipaddress.IPv6Address(value).exploded,
                  str(ipaddress.IPv4Address(value >> 96))]
    df = with_address(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "a")
    df = with_ipv6_text(df, "a_bits", "text6")
    rows = df.select("t", "a_version", F.when(F.col("a_version") == 4, format_ipv4(F.col("a_bits")))
                     .otherwise(F.col("text6")).alias("text")).collect()
    for r in rows:
        try:
            addr = ipaddress.ip_address(r.t)
            expected = (addr.version, addr.compressed)
        except ValueError:
            expected = (None, None)
        assert (r.a_version, r.text if r.a_version else None) == expected, r.t
