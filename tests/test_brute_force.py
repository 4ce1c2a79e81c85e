"""Queries over decoded events against plain-Python versions over the raw rows."""

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickrate.plans import archive, offsets, registry, spool, topic
from clickrate.sources import tables
from click_records import strict_decode

US = 1_000_000
HOST_SCALES = ["sf0.01", "odd"]


def _raw(spark, folder, name, *cols):
    df = tables.read_table(spark, folder, name)
    out = []
    for r in df.select(*[F.unix_micros(c).alias(c) if dict(df.dtypes)[c] == "timestamp" else F.col(c) for c in cols]).toLocalIterator():
        out.append(tuple(r))
    return out


@pytest.fixture(scope="module", params=HOST_SCALES)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def decoded(spark, folder):
    """Valid click events, one per (partition, offset), decoded in Python."""
    rows = _raw(spark, folder, "topic_records", "topic", "kafka_partition", "kafka_offset", "key", "value", "broker_time")
    seen = {}
    for t, p, o, key, value, broker in rows:
        if t == "clicks":
            seen[(p, o)] = (key, value, broker)
    events = {}
    for (p, o), (key, value, broker) in seen.items():
        d = strict_decode(value)
        if d:
            events[(p, o)] = dict(type=d[0], ip=d[1], s=d[2], url=d[3], arrival=broker, key=key)
    return seen, events


@pytest.fixture(scope="module")
def hosts(spark, folder):
    return {r[1]: r[0] for r in _raw(spark, folder, "sites", "site_id", "host")}


def _secs(df, *cols):
    return df.select(*[F.unix_micros(c).alias(c) if dict(df.dtypes).get(c) == "timestamp" else F.col(c) for c in cols])


def test_traffic_by_site_hour(spark, folder, decoded, hosts):
    want = Counter()
    for e in decoded[1].values():
        hour = e["arrival"] // (3600 * US) * 3600 * US
        want[(hour, e["url"] if e["url"] in hosts else None, e["type"])] += 1
    got = {}
    for r in _secs(topic.traffic_by_site_hour(spark, folder), "hour", "host", "clicks", "impressions").collect():
        got[(r.hour, r.host, "click")] = r.clicks
        got[(r.hour, r.host, "impression")] = r.impressions
    assert {k: v for k, v in got.items() if v} == dict(want)


def test_arrival_delay_and_outliers(spark, folder, decoded, hosts):
    by_host = defaultdict(list)
    by_ip = defaultdict(list)
    for e in decoded[1].values():
        delay = (e["arrival"] - e["s"] * US) / US
        by_host[e["url"] if e["url"] in hosts else None].append(delay)
        by_ip[e["ip"]].append((delay, e["s"]))
    got = {r.host: r for r in topic.arrival_delay_by_site(spark, folder).collect()}
    assert set(got) == set(by_host)
    for h, ds in by_host.items():
        r = got[h]
        assert (r.events, r.late_events, r.early_events) == (len(ds), sum(d > 60 for d in ds), sum(d < 0 for d in ds))
        assert math.isclose(r.max_delay_s, max(ds)) and math.isclose(r.mean_delay_s, sum(ds) / len(ds), rel_tol=1e-9, abs_tol=1e-6)
    want = {}
    for ip, rows in by_ip.items():
        out = [s for d, s in rows if d > 600 or d < -600]
        if out:
            want[ip] = (len(out), len(rows), min(out) * US, max(out) * US)
    got = {r.ip: (r.outliers, r.events, r.earliest_event_time, r.latest_event_time) for r in _secs(topic.clock_outlier_events(spark, folder), "ip", "outliers", "events", "earliest_event_time", "latest_event_time").collect()}
    assert got == want


def test_key_mismatch_and_top_overall(spark, folder, decoded):
    want = {(p, o): (e["key"], e["ip"]) for (p, o), e in decoded[1].items() if e["key"] is None or e["key"] != e["ip"]}
    got = {(r.kafka_partition, r.kafka_offset): (r.key, r.ip) for r in topic.key_value_mismatch(spark, folder).collect()}
    assert got == want
    counts = Counter(e["ip"] for e in decoded[1].values())
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5]
    got = [(r.rank, r.ip, r.events) for r in topic.top_active_overall(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, ip, n) for i, (ip, n) in enumerate(top)]


def test_ip_spelling_variants(spark, folder, decoded):
    groups = defaultdict(Counter)
    for e in decoded[1].values():
        normal = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", e["ip"])
        normal = normal.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        groups[normal][e["ip"]] += 1
    want = {n: (tuple(sorted(c, key=lambda s: s.encode("utf-8"))), sum(c.values())) for n, c in groups.items() if len(c) >= 2}
    got = {r.normal: (tuple(r.spellings), r.events) for r in topic.ip_spelling_variants(spark, folder).collect()}
    assert got == want


def _panes(events, slide=10):
    panes = defaultdict(lambda: [0, None, None])
    for e in events:
        a = e["arrival"]
        t = (a // (slide * US) + 1) * slide
        p = panes[(e["ip"], t)]
        p[0] += 1
        p[1] = e["s"] if p[1] is None else min(p[1], e["s"])
        p[2] = e["s"] if p[2] is None else max(p[2], e["s"])
    return panes


def test_windows_rates_and_top_per_tick(spark, folder, decoded):
    panes = _panes(decoded[1].values())
    windows = defaultdict(lambda: [0, None, None])
    for (ip, t), (n, lo, hi) in panes.items():
        for k in range(60):
            w = windows[(ip, t + 10 * k)]
            w[0] += n
            w[1] = lo if w[1] is None else min(w[1], lo)
            w[2] = hi if w[2] is None else max(w[2], hi)
    rates = {}
    for r in _secs(topic.window_rates(spark, folder), "ip", "tick", "event_count", "span_ms", "rate").collect():
        rates[(r.ip, r.tick // US)] = (r.event_count, r.span_ms, r.rate)
    assert len(rates) == len(windows)
    for key, (n, lo, hi) in windows.items():
        span = (hi - lo) * 1000
        assert rates[key] == (n, span, math.inf if span == 0 else n / span)
    per_tick = defaultdict(list)
    for (ip, t), (n, _, _) in windows.items():
        per_tick[t].append((-n, ip.encode("utf-8"), ip))
    want = set()
    for t, rows in per_tick.items():
        for rank, (neg, _, ip) in enumerate(sorted(rows)[:5], start=1):
            want.add((t, rank, ip, -neg))
    got = {(r.tick // US, r.rank, r.ip, r.event_count) for r in _secs(topic.top_active_per_tick(spark, folder), "tick", "rank", "ip", "event_count").collect()}
    assert got == want


def test_blocked_share(spark, folder, decoded, hosts):
    reg = _raw(spark, folder, "bot_registry", "ip", "detected_at", "expires_at")
    spans = defaultdict(list)
    for ip, d, x in reg:
        spans[ip].append((d, x))
    totals, listed = Counter(), Counter()
    for e in decoded[1].values():
        if e["url"] in hosts:
            totals[hosts[e["url"]]] += 1
            if any(d <= e["arrival"] < x for d, x in spans[e["ip"]]):
                listed[hosts[e["url"]]] += 1
    for r in registry.blocked_share_by_site(spark, folder).collect():
        assert (r.events, r.listed_events) == (totals[r.site_id], listed[r.site_id])
        assert r.listed_share == (listed[r.site_id] / totals[r.site_id] if totals[r.site_id] else None)


def test_insert_if_absent(spark, folder):
    rows = set(_raw(spark, folder, "bot_registry", "ip", "last_seen", "detected_at", "expires_at", "batch_id"))
    by_ip = defaultdict(list)
    for r in rows:
        by_ip[r[0]].append(r)
    low = -(2**62)
    want = set()
    for ip, writes in by_ip.items():
        writes.sort(key=lambda r: (r[2], -r[3], -(r[1] if r[1] is not None else low), -(r[4] if r[4] is not None else low)))
        accepted, judged = [], set()
        for w in writes:
            if w[2] in judged:
                continue
            judged.add(w[2])
            if any(a[2] <= w[2] < a[3] for a in accepted):
                continue
            accepted.append(w)
        want.update(accepted)
    got = set(tuple(r) for r in _secs(registry.registry_insert_if_absent(spark, folder), "ip", "last_seen", "detected_at", "expires_at", "batch_id").collect())
    assert got == want


def test_consumer_lag(spark, folder, decoded):
    seen = decoded[0]
    commits = _raw(spark, folder, "offset_commits", "group_id", "topic", "kafka_partition", "committed_offset", "commit_time")
    commits = [c for c in commits if c[1] == "clicks"]
    day = min(b for _, _, b in seen.values()) // (86400 * US) * 86400 * US
    want = {}
    for g, p in {(c[0], c[2]) for c in commits}:
        for h in range(1, 25):
            hour = day + h * 3600 * US
            before = [(c[4], c[3]) for c in commits if c[0] == g and c[2] == p and c[4] < hour]
            pos = max(before)[1] if before else None
            lag = sum(1 for (pp, o), (_, _, b) in seen.items() if pp == p and b < hour and (pos is None or o >= pos))
            want[(g, p, hour)] = (pos, lag)
    for bucket in (offsets.OFFSET_BUCKET, 7):
        lag = offsets.consumer_lag_hourly(spark, folder, bucket)
        got = {(r.group_id, r.kafka_partition, r.hour): (r.position, r.lag) for r in _secs(lag, "group_id", "kafka_partition", "hour", "position", "lag").collect()}
        assert got == want


def test_spool_jobs(spark, folder):
    lines = {}
    for f, n, v, t in _raw(spark, folder, "spool_lines", "file_name", "line_no", "value", "file_time"):
        lines[(f, n)] = (v, t)
    want_events = {}
    stats = defaultdict(lambda: [0, 0, None, None, None])
    for (f, n), (v, t) in lines.items():
        d = strict_decode(v)
        s = stats[f]
        s[0] += 1
        s[4] = t
        if d:
            want_events[(f, n)] = (d[0], d[1], d[2] * US, d[3], t)
            s[1] += 1
            s[2] = d[2] if s[2] is None else min(s[2], d[2])
            s[3] = d[2] if s[3] is None else max(s[3], d[2])
    got = {(r.file_name, r.line_no): (r.event_type, r.ip, r.event_time, r.url, r.arrival_time) for r in _secs(spool.decode_spool_events(spark, folder), "file_name", "line_no", "event_type", "ip", "event_time", "url", "arrival_time").collect()}
    assert got == want_events
    got = {r.file_name: r for r in _secs(spool.spool_file_stats(spark, folder), "file_name", "site", "lines", "valid_lines", "first_event_time", "last_event_time", "file_time", "max_buffer_s").collect()}
    for f, (n, valid, lo, hi, t) in stats.items():
        r = got[f]
        assert (r.site, r.lines, r.valid_lines) == (f.split("_", 1)[0], n, valid)
        assert (r.first_event_time, r.last_event_time) == ((lo * US, hi * US) if lo is not None else (None, None))
        assert r.max_buffer_s == (None if lo is None else pytest.approx((t - lo * US) / US))
    key_re = re.compile(r'"ip":[^"]*"([^"]*)"', re.S)
    for r in spool.forward_spool_to_topic(spark, folder).collect():
        m = key_re.search(r.value)
        assert r.key == (m.group(1) if m else None)
        assert r.value == lines[(r.file_name, r.line_no)][0]


def test_archive_url_variants(spark, folder, hosts):
    urls = Counter(u for (u,) in _raw(spark, folder, "archived_events", "url"))
    want = {}
    for u, n in urls.items():
        if u in hosts:
            continue
        normal = unicodedata.normalize("NFC", u.strip()).lower()
        if normal in hosts:
            want[(normal, u)] = n
    got = {(r.host, r.url): r.events for r in archive.url_spelling_variants(spark, folder).collect()}
    assert got == want


def test_rate_leaders_per_tick(spark, folder, decoded):
    panes = _panes(decoded[1].values())
    windows = defaultdict(lambda: [0, None, None])
    for (ip, t), (n, lo, hi) in panes.items():
        for k in range(60):
            w = windows[(ip, t + 10 * k)]
            w[0] += n
            w[1] = lo if w[1] is None else min(w[1], lo)
            w[2] = hi if w[2] is None else max(w[2], hi)
    per_tick = defaultdict(list)
    for (ip, t), (n, lo, hi) in windows.items():
        if n >= 1000:
            rate = math.inf if hi == lo else n / (hi - lo)
            per_tick[t].append((-rate, ip.encode("utf-8"), ip, n, rate))
    want = {(t, rank, ip, n, rate) for t, rows in per_tick.items() for rank, (_, _, ip, n, rate) in enumerate(sorted(rows)[:5], start=1)}
    got = {(r.tick // US, r.rank, r.ip, r.event_count, r.rate) for r in _secs(topic.rate_leaders_per_tick(spark, folder), "tick", "rank", "ip", "event_count", "rate").collect()}
    assert got == want
