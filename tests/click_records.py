"""Built topic records and plain-Python helpers that several tests share."""

import datetime as dt
import json
import re

DIGITS = re.compile(r"[+-]?[0-9]+")


def strict_decode(value):
    """Strict decoder on the standard library: strict JSON, last repeated member wins."""
    if value is None:
        return None

    def reject(constant):
        raise ValueError(constant)

    try:
        obj = json.loads(value, parse_constant=reject)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    fields = [obj.get(k) for k in ("type", "ip", "unix_time", "url")]
    if not all(isinstance(f, str) for f in fields) or fields[0] not in ("click", "impression"):
        return None
    if not DIGITS.fullmatch(fields[2]) or not (-62135596800 <= int(fields[2]) <= 253402300799):
        return None
    return fields[0], fields[1], int(fields[2]), fields[3]


def as_rows(df):
    """Rows as sorted tuples with timestamps as epoch microseconds, for exact comparison."""
    def norm(v):
        if isinstance(v, dt.datetime):
            if v.tzinfo is None:
                v = v.replace(tzinfo=dt.timezone.utc)
            return int(v.timestamp() * 1_000_000)
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(norm(v) for v in r) for r in df), key=repr)


DAY = dt.datetime(2026, 12, 7, tzinfo=dt.timezone.utc)
BASE = int(DAY.timestamp())


def wire_line(ip, t, kind="click", url="www.example.test"):
    return '{"type":"%s","ip":"%s","unix_time":"%d","url":"%s"}' % (kind, ip, t, url)


def topic_rows():
    """Made-up topic records: two fast senders, background traffic, copies and bad lines."""
    rows, offset = [], 0

    def add(value, arrival, key=None, partition=0):
        nonlocal offset
        rows.append((offset, "clicks", partition, key, value, DAY + dt.timedelta(seconds=arrival)))
        offset += 1

    for s in range(0, 1300):  # 20 per second for 1300 s: flagged twice
        for _ in range(20):
            add(wire_line("198.51.100.7", BASE + s), s + 0.5, partition=1)
    for _ in range(1000):  # a burst late in the day, listed by a seeded registry row
        add(wire_line("203.0.113.9", BASE + 5000), 5003.0, partition=2)
    for s in range(0, 4000, 7):  # background
        add(wire_line("10.0.0.%d" % (s % 50), BASE + s, "impression"), s + 1.25)
    add('{"type":"click","ip":7,"unix_time":"5","url":"x"}', 10.0)  # made-up malformed line
    add('{"type":"click","ip":"1.1.1.1","unix_time":"5","url":"x"} trailing', 11.0)
    copies = [r for r in rows[:300]]  # export retries repeat records exactly
    return rows + copies
