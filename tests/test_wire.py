"""Wire decoding, encoding, forwarder keys and arrival ticks on literal rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickrate.functions.wire import ip_key, tick_of
from clickrate.operators import events as ev

KEEP = [
    '{"type":"click","ip":"192.0.2.1","unix_time":"1704067200","url":"a.example"}',
    '{"type":"impression","ip":"192.0.2.1","unix_time":"1704067200","url":"a.example"}',
    '{"x":1,"type":"click","ip":"192.0.2.1","unix_time":"1704067200","url":"a.example"}',
    '{"type":"click","ip":"","unix_time":"1704067200","url":""}',
    '{"type":"click","ip":"192.0.2.1","unix_time":"+5","url":"a.example"}',
    '{"type":"click","ip":"192.0.2.1","unix_time":"-1","url":"a.example"}',
    '{"type":"view","type":"click","ip":"192.0.2.1","unix_time":"5","url":"a.example"}',
    ' \t{"type":"click","ip":"1\\u0032","unix_time":"5","url":"a\\"b"}\r\n',
    '{"type":"click","ip":"x","unix_time":"5","url":"u","proxy":{"ip":"y","ip":"z"}}',
    '{"type":"click","ip":"192.0.2.1","unix_time":"-62135596800","url":"a"}',
    '{"type":"click","ip":"192.0.2.1","unix_time":"253402300799","url":"a"}',
]
DROP = [
    '{"type":"click","ip":"192.0.2.1","unix_time":1704067200,"url":"a.example"}',
    '{"type":"click","ip":"192.0.2.1","unix_time":"5.5","url":"a.example"}',
    '{"type":"click","ip":"192.0.2.1","unix_time":" 5","url":"a.example"}',
    '{"type":"click","ip":"192.0.2.1","unix_time":"5\\n","url":"a.example"}',
    '{"type":"click","ip":"192.0.2.1","unix_time":"9223372036854775807","url":"a.example"}',
    '{"type":"click","ip":"192.0.2.1","unix_time":"253402300800","url":"a"}',
    '{"type":"Click","ip":"192.0.2.1","unix_time":"5","url":"a.example"}',
    '{"type":"view","ip":"192.0.2.1","unix_time":"5","url":"a.example"}',
    '{"type":"click","ip":7,"unix_time":"5","url":"a.example"}',
    '{"type":"click","ip":"192.0.2.1","unix_time":"5"}',
    '{"type":"click","ip":"192.0.2.1","unix_time":"5","url":null}',
    "{'type':'click','ip':'192.0.2.1','unix_time':'5','url':'a.example'}",
    '{"type":"click","ip":"192.0.2.1","unix_time":"5","url":"a.example"} x',
    '{"type":"click","ip":"192.0.2.1","unix_time":"5","url":"a.example"}]',
    '{"type":"click","ip":"192.0.2.1","unix_time":"5","url":"a.example"}}',
    '[{"type":"click","ip":"192.0.2.1","unix_time":"5","url":"a.example"}]',
    '{"type":"click","ip":"192.0.2.1"',
    '{"type":"click","ip":"a\tb","unix_time":"5","url":"a.example"}',
    "",
    None,
]


def test_decode_keeps_and_drops(spark):
    rows = [(i, v) for i, v in enumerate(KEEP + DROP)]
    df = spark.createDataFrame(rows, "i int, value string")
    got = {r.i: r.is_valid for r in ev.decode_lines(df).select("i", "is_valid").collect()}
    assert [got[i] for i in range(len(KEEP))] == [True] * len(KEEP)
    assert [got[len(KEEP) + i] for i in range(len(DROP))] == [False] * len(DROP)


def test_decode_fields(spark):
    df = spark.createDataFrame([(KEEP[6],), (KEEP[7],), (KEEP[4],)], "value string")
    out = ev.decode_lines(df).select("event_type", "ip", F.unix_seconds("event_time").alias("s"), "url").collect()
    assert [tuple(r) for r in out] == [("click", "192.0.2.1", 5, "a.example"), ("click", "12", 5, 'a"b'), ("click", "192.0.2.1", 5, "a.example")]


def test_encode_round_trip_odd_strings(spark):
    # Made-up events with quotes, backslashes, control characters and non-ASCII text.
    rows = [
        ("click", 'a"b\\c', dt.datetime(2026, 12, 7, 1, 2, 3), "café.example"),
        ("impression", "\t\n\u0001", dt.datetime(1969, 12, 31, 23, 59, 59), ""),
        ("click", " 10.0.0.1 ", dt.datetime(2040, 1, 1), "https://x.example/p?q=1&r=é"),
    ]
    events = spark.createDataFrame(rows, "event_type string, ip string, event_time timestamp, url string")
    lines = ev.encode_events(events)
    first = lines.collect()[0].line
    assert first.startswith('{"type":"click","ip":"a\\"b\\\\c","unix_time":"')
    back = ev.decode_lines(lines, "line").select("is_valid", "event_type", "ip", "event_time", "url").collect()
    assert all(r.is_valid for r in back)
    assert sorted((r.event_type, r.ip, r.event_time, r.url) for r in back) == sorted(rows)


@pytest.mark.parametrize(
    "line,key",
    [
        ('{"type":"click","ip":"192.0.2.1","unix_time":"5","url":"a"}', "192.0.2.1"),
        ('{"type":"click","ip":7,"unix_time":"5","url":"a"}', "unix_time"),
        ('{"ip": "", "type":"click"}', ""),
        ('{"type":"click"}', None),
        ('{"ip":"x', None),
    ],
)
def test_forwarder_key(spark, line, key):
    df = spark.createDataFrame([(line,)], "value string")
    assert df.select(ip_key(F.col("value")).alias("k")).collect()[0].k == key


def test_tick_is_end_of_arrival_interval(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 12, 7, 0, 0, 0),), (dt.datetime(2026, 12, 7, 0, 0, 9, 999999),), (dt.datetime(1969, 12, 31, 23, 59, 55),)],
        "a timestamp",
    )
    ticks = [r.t for r in df.select(tick_of(F.col("a"), 10).alias("t")).collect()]
    assert ticks == [dt.datetime(2026, 12, 7, 0, 0, 10), dt.datetime(2026, 12, 7, 0, 0, 10), dt.datetime(1970, 1, 1, 0, 0, 0)]
