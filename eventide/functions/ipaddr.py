"""IPv4 and IPv6 addresses as Spark expressions.

An address is represented by its bit string (32 or 128 characters of ``0``/``1``), so a
CIDR block is a prefix of that string: containment and longest-prefix matching become
equality joins on ``(version, prefix length, leading bits)``.

Accepted text: IPv4 as four decimal octets 0-255 without leading zeros; IPv6 in the
standard text forms (one- to four-digit hex groups, at most one ``::``, optionally a dotted
IPv4 tail). IPv6 output uses the canonical compressed lower-case form: leading zeros
dropped and the longest run of two or more zero groups (the leftmost on a tie) written ``::``.

Parsing is done in stages, each adding a column that the next refers to by name, so every
intermediate value is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_TEXT = rf"\A{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}\z"
HEX_GROUP = r"\A[0-9A-Fa-f]{1,4}\z"


def ipv4_bits(text: Column) -> Column:
    """32-character bit string of a dotted-decimal IPv4 address; NULL if not one."""
    parts = F.split(text, r"\.")
    return F.when(text.rlike(IPV4_TEXT),
                  F.concat(*[F.lpad(F.conv(parts.getItem(i), 10, 2), 8, "0") for i in range(4)]))


def _empty() -> Column:
    return F.array().cast("array<string>")


def _groups(part: Column) -> Column:
    """Hex groups of one side of ``::`` (an empty side gives no groups)."""
    return F.when(part == "", _empty()).otherwise(F.split(part, ":"))


def with_address(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``<out>_version`` (4 or 6) and ``<out>_bits`` for the address text in
    ``text_col``; both NULL when the text is neither an IPv4 nor an IPv6 address."""
    t = F.col(text_col)
    p = f"_{out}_"
    c = lambda name: F.col(p + name)
    staged = (df
        .withColumn(p + "v4", ipv4_bits(t))
        .withColumn(p + "tail", F.coalesce(t.contains("."), F.lit(False)))
        .withColumn(p + "shape", F.coalesce(t.contains(":") & t.rlike(r"\A[0-9A-Fa-f:.]+\z"), F.lit(False)))
        .withColumn(p + "cut", F.length(t) - F.locate(":", F.reverse(t)) + 1))
    through_cut = F.substring(t, F.lit(1), c("cut"))
    staged = (staged
        .withColumn(p + "head", F.when(~c("shape"), F.lit(None).cast("string"))
                                 .when(~c("tail"), t)
                                 .when(through_cut.endswith("::"), through_cut)
                                 .otherwise(F.substring(t, F.lit(1), c("cut") - 1)))
        .withColumn(p + "tailbits", F.when(c("tail"), ipv4_bits(F.substring(t, c("cut") + 1, F.lit(64))))))
    staged = staged.withColumn(p + "pieces", F.split(c("head"), "::", -1))
    staged = staged.withColumn(p + "compressed", F.size(c("pieces")) == 2)
    staged = (staged
        .withColumn(p + "left", _groups(c("pieces").getItem(0)))
        .withColumn(p + "right", F.when(c("compressed"), _groups(c("pieces").getItem(1))).otherwise(_empty())))
    staged = staged.withColumn(p + "explicit", F.concat(c("left"), c("right")))
    staged = (staged
        .withColumn(p + "total", F.size(c("explicit")) + F.when(c("tail"), 2).otherwise(0))
        .withColumn(p + "groups_ok", F.forall(c("explicit"), lambda g: g.rlike(HEX_GROUP))))
    staged = staged.withColumn(p + "valid6", c("shape") & (F.size(c("pieces")) <= 2) & c("groups_ok")
                               & F.when(c("compressed"), c("total") <= 7).otherwise(c("total") == 8)
                               & (~c("tail") | c("tailbits").isNotNull()))
    full = F.when(c("compressed"), F.concat(c("left"), F.array_repeat(F.lit("0"), 8 - c("total")), c("right"))
                  ).otherwise(c("explicit"))
    staged = staged.withColumn(p + "hex", F.when(c("valid6"), F.array_join(
        F.transform(full, lambda g: F.lpad(F.lower(g), 4, "0")), "")))
    chunk = lambda i: F.lpad(F.conv(F.substring(c("hex"), 1 + 8 * i, 8), 16, 2), 32, "0")
    bits6 = F.concat(chunk(0), chunk(1), chunk(2), F.when(c("tail"), c("tailbits")).otherwise(chunk(3)))
    staged = staged.withColumn(p + "v6", F.when(c("hex").isNotNull(), bits6))
    staged = (staged
        .withColumn(out + "_version", F.when(c("v4").isNotNull(), 4).when(c("v6").isNotNull(), 6))
        .withColumn(out + "_bits", F.coalesce(c("v4"), c("v6"))))
    temps = [p + n for n in ("v4", "tail", "shape", "cut", "head", "tailbits", "pieces", "compressed", "left",
                             "right", "explicit", "total", "groups_ok", "valid6", "hex", "v6")]
    return staged.drop(*temps)


def format_ipv4(bits: Column) -> Column:
    return F.concat_ws(".", *[F.conv(F.substring(bits, 1 + 8 * i, 8), 2, 10) for i in range(4)])


def with_ipv6_text(df: DataFrame, bits_col: str, out: str) -> DataFrame:
    """Add ``out``: canonical compressed lower-case text of a 128-bit string column."""
    p = f"_{out}_"
    bits = F.col(bits_col)
    staged = df.withColumn(p + "groups", F.array(*[F.lower(F.conv(F.substring(bits, 1 + 16 * i, 16), 2, 16))
                                                  for i in range(8)]))
    groups = F.col(p + "groups")
    staged = staged.withColumn(p + "mask", F.array_join(F.transform(groups, lambda g: F.when(g == "0", "1").otherwise("0")), ""))
    mask = F.col(p + "mask")
    result = F.array_join(groups, ":")
    # Shorter runs first, so the longest run found wins; locate finds the leftmost one.
    for run in range(2, 9):
        pos = F.locate("1" * run, mask)
        left = F.array_join(F.slice(groups, F.lit(1), F.greatest(pos - 1, F.lit(0))), ":")
        rest = 9 - pos - run
        right = F.when(rest > 0, F.array_join(F.slice(groups, pos + run, F.greatest(rest, F.lit(1))), ":")).otherwise(F.lit(""))
        result = F.when(pos > 0, F.concat(left, F.lit("::"), right)).otherwise(result)
    # IPv4-mapped addresses (::ffff:0:0/96) keep their IPv4 part in dotted form.
    mapped = F.substring(bits, 1, 96) == F.lit("0" * 80 + "1" * 16)
    result = F.when(mapped, F.concat(F.lit("::ffff:"), format_ipv4(F.substring(bits, 97, 32)))).otherwise(result)
    return staged.withColumn(out, F.when(bits.isNotNull(), result)).drop(p + "groups", p + "mask")


def with_cidr(df: DataFrame, network_col: str, out: str) -> DataFrame:
    """Add ``<out>_version``, ``<out>_prefix_len`` and ``<out>_bits`` for valid CIDR text (an
    address, ``/``, a prefix of 0-32 or 0-128, no host bits set); all NULL otherwise."""
    p = f"_{out}_"
    parts = F.split(F.col(network_col), "/", -1)
    staged = (df.withColumn(p + "ok", (F.size(parts) == 2) & parts.getItem(1).rlike(r"\A[0-9]{1,3}\z"))
                .withColumn(p + "addr_text", F.when(F.col(p + "ok"), parts.getItem(0)))
                .withColumn(p + "plen", F.when(F.col(p + "ok"), parts.getItem(1).cast("int"))))
    staged = with_address(staged, p + "addr_text", p + "addr")
    version, bits, plen = F.col(p + "addr_version"), F.col(p + "addr_bits"), F.col(p + "plen")
    width = F.when(version == 4, 32).otherwise(128)
    host = F.substring(bits, plen + 1, F.lit(128))
    staged = staged.withColumn(p + "valid", F.coalesce(version.isNotNull() & (plen <= width) & ~host.contains("1"),
                                                       F.lit(False)))
    valid = F.col(p + "valid")
    return (staged.withColumn(out + "_version", F.when(valid, version))
                  .withColumn(out + "_prefix_len", F.when(valid, plen))
                  .withColumn(out + "_bits", F.when(valid, bits))
                  .drop(p + "ok", p + "addr_text", p + "plen", p + "addr_version", p + "addr_bits", p + "valid"))
