"""IP geolocation: validating address blocks and longest-prefix lookups.

Blocks are CIDR ranges with a country and city. Lookups are exact equality joins: each
distinct address is expanded once per prefix length that occurs in the block table (at most
33 for IPv4 and 129 for IPv6) and joined on ``(version, prefix_len, leading bits)``; the
longest matching prefix wins. No range or nested-loop join is needed, and Spark picks a
broadcast join when the block table is small enough (its size is checked by the planner at
run time), a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.ipaddr import format_ipv4, with_address, with_cidr, with_ipv6_text
from eventide.session import materialize


def load_blocks(blocks: DataFrame, network_col: str = "network"):
    """(valid, invalid) block rows. Valid rows gain ``version``, ``prefix_len``,
    ``first_ip``, ``last_ip`` and ``prefix`` (the leading bits); invalid rows are returned
    unchanged."""
    # Parsed once and written: the block table is small, and filters on the parsed columns
    # must not be pushed back into (and duplicated across) the parsing stages.
    parsed = materialize(with_cidr(blocks, network_col, "_cidr"))
    cidr_cols = ["_cidr_version", "_cidr_prefix_len", "_cidr_bits"]
    valid = parsed.where(F.col("_cidr_bits").isNotNull())
    invalid = parsed.where(F.col("_cidr_bits").isNull()).drop(*cidr_cols)
    bits = F.col("_cidr_bits")
    plen = F.col("_cidr_prefix_len")
    prefix = F.substring(bits, F.lit(1), plen)
    width = F.when(F.col("_cidr_version") == 4, 32).otherwise(128)
    valid = (valid.withColumn("version", F.col("_cidr_version"))
                  .withColumn("prefix_len", plen)
                  .withColumn("prefix", prefix)
                  .withColumn("_first", bits)
                  .withColumn("_last", F.concat(prefix, F.repeat(F.lit("1"), width - plen))))
    valid = with_ipv6_text(valid, "_first", "_first6")
    valid = with_ipv6_text(valid, "_last", "_last6")
    v4 = F.col("version") == 4
    valid = (valid.withColumn("first_ip", F.when(v4, format_ipv4(F.col("_first"))).otherwise(F.col("_first6")))
                  .withColumn("last_ip", F.when(v4, format_ipv4(F.col("_last"))).otherwise(F.col("_last6")))
                  .drop(*cidr_cols, "_first", "_last", "_first6", "_last6"))
    return materialize(valid), invalid


def lookup(addresses: DataFrame, text_col: str, valid_blocks: DataFrame, attrs=("country_iso", "city")) -> DataFrame:
    """For each *distinct* address text, the attributes of the longest-prefix block of the
    same IP version. Returns ``text_col``, ``is_address``, ``matched`` and ``attrs``; texts
    that are not addresses or match no block get NULL attributes."""
    texts = addresses.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    # One row per distinct address text, parsed once and written (see load_blocks).
    parsed = materialize(with_address(texts, text_col, "_addr"))
    # At most 33 + 129 distinct (version, prefix length) pairs: a proven bound, so broadcast.
    lengths = valid_blocks.select("version", "prefix_len").distinct()
    candidates = (parsed.where(F.col("_addr_bits").isNotNull())
                        .join(F.broadcast(lengths), F.col("_addr_version") == lengths["version"])
                        .select(text_col, "version", "prefix_len",
                                F.substring(F.col("_addr_bits"), F.lit(1), F.col("prefix_len")).alias("prefix")))
    blocks = valid_blocks.select("version", "prefix_len", "prefix", "network", *attrs)
    hits = candidates.join(blocks, ["version", "prefix_len", "prefix"])
    best = hits.groupBy(text_col).agg(
        F.min_by(F.struct(*attrs), F.struct((-F.col("prefix_len")).alias("p"), F.col("network"))).alias("_best"))
    return (parsed.join(best, text_col, "left")
                  .select(text_col, F.col("_addr_bits").isNotNull().alias("is_address"),
                          F.col("_best").isNotNull().alias("matched"),
                          *[F.col("_best")[a].alias(a) for a in attrs]))
