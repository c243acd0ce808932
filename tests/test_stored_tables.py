"""Jobs over the stored tables checked against plain sequential Python models."""

import datetime as dt
import json
import re
from collections import defaultdict

from eventide.plans import netlog, shop
from eventide.sources.tables import read_table

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$")


def shop_rows(spark, d):
    out = []
    for r in read_table(spark, d, "shop_events").collect():
        try:
            o = json.loads(r.payload)
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        oid = o.get("orderid")
        ts = oid if isinstance(oid, int) and not isinstance(oid, bool) else (
            int(oid) if isinstance(oid, str) and re.fullmatch(r"[0-9]+", oid) else None)
        user = o.get("userid") if isinstance(o.get("userid"), str) else None
        behave = o.get("behave") if isinstance(o.get("behave"), str) else None
        out.append((r.arrival_no, user, behave, ts))
    return out


def test_order_patterns_match_models(spark, small_dir):
    rows = shop_rows(spark, small_dir)
    by_user = defaultdict(list)
    for a, u, b, ts in rows:
        if u is not None and ts is not None:
            by_user[u].append((ts, a, b))
    over, unpaid = set(), set()
    for u, seq in by_user.items():
        seq.sort()
        for i, (t, a, b) in enumerate(seq):
            if b == "order":
                nxt = next(((t2, a2) for t2, a2, b2 in seq[i + 1:] if b2 == "pay"), None)
                if nxt:
                    over.add((a, nxt[1]))
                if nxt is None or nxt[0] - t >= 600_000:
                    unpaid.add(a)
    assert {(r.order_arrival_no, r.pay_arrival_no) for r in shop.order_then_pay(spark, small_dir).collect()} == over
    assert {r.order_arrival_no for r in shop.unpaid_orders(spark, small_dir).collect()} == unpaid


def test_log_watermark_matches_model(spark, small_dir):
    raw = read_table(spark, small_dir, "netlog_records").collect()
    seen, timed = set(), []
    for r in raw:
        if (r.partition, r.offset) in seen:
            continue
        seen.add((r.partition, r.offset))
        try:
            o = json.loads(bytes(r.value).decode()) if r.value is not None else None
        except ValueError:
            o = None
        t = o.get("timestamp") if isinstance(o, dict) else None
        if isinstance(t, str) and ISO.match(t):
            try:
                ev = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%S.%fZ")
            except ValueError:
                continue
            timed.append((r.timestamp, r.partition, r.offset, ev))
    timed.sort()
    sources = {p for _, p, _, _ in timed}
    cur, expected = {}, {}
    for _, p, o, ev in timed:
        w = min(cur.values()) - dt.timedelta(milliseconds=2001) if set(cur) == sources else None
        expected[(p, o)] = (w, w is not None and ev <= w)
        cur[p] = max(cur.get(p, ev), ev)
    got = {(r.partition, r.offset): (r.watermark, r.is_late) for r in netlog.tag_late_logs(spark, small_dir).collect()}
    assert got == expected


def test_ip_lookup_matches_python_ipaddress(spark, small_dir):
    import ipaddress

    from eventide.plans import geo

    blocks = []
    for r in read_table(spark, small_dir, "ip_blocks").collect():
        m = re.fullmatch(r"(.+)/([0-9]{1,3})", r.network)
        try:
            if not m:
                raise ValueError(r.network)
            ipaddress.ip_address(m.group(1))
            blocks.append((ipaddress.ip_network(r.network, strict=True), r.network, r.country_iso, r.city))
        except ValueError:
            continue

    def place(text):
        try:
            addr = ipaddress.ip_address(text)
        except ValueError:
            return None, None
        hits = [b for b in blocks if b[0].version == addr.version and addr in b[0]]
        if not hits:
            return None, None
        best = min(hits, key=lambda b: (-b[0].prefixlen, b[1]))
        return best[2], best[3]

    expected, seen = set(), set()
    for r in read_table(spark, small_dir, "netlog_records").collect():
        if (r.partition, r.offset) in seen:
            continue
        seen.add((r.partition, r.offset))
        try:
            o = json.loads(bytes(r.value).decode()) if r.value is not None else None
        except ValueError:
            o = None
        text = o.get("id.resp_h") if isinstance(o, dict) and isinstance(o.get("id.resp_h"), str) else None
        country, city = place(text) if text is not None else (None, None)
        expected.add((r.partition, r.offset, text, country, city))
    assert {tuple(r) for r in geo.ip_lookup_job(spark, small_dir).collect()} == expected


def test_quarantine_and_clean_tables_partition_the_records(spark, small_dir, scratch):
    out = f"{scratch}/records"
    bad = netlog.quarantine_bad_logs(spark, small_dir, out_dir=out)
    clean = netlog.clean_records(spark, out)
    raw = read_table(spark, small_dir, "netlog_records").dropDuplicates(["topic", "partition", "offset"])
    keys = lambda df: {(r.partition, r.offset) for r in df.select("partition", "offset").collect()}
    assert keys(bad).isdisjoint(keys(clean)) and keys(bad) | keys(clean) == keys(raw)
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    assert clean.select(*cols).exceptAll(raw.select(*cols)).count() == 0
