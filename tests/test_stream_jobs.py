"""Streaming jobs against their table-mode counterparts on built input."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickrate.functions.wire import tick_of
from clickrate.operators import detect, events, stats
from clickrate.rule import PRODUCTION
from clickrate.sources.tables import TOPIC_RECORDS_SCHEMA
from click_records import BASE, DAY, strict_decode, topic_rows


@pytest.fixture(scope="module")
def topic(spark):
    return spark.createDataFrame(topic_rows(), TOPIC_RECORDS_SCHEMA)


@pytest.fixture(scope="module")
def seeds(spark):
    start = DAY + dt.timedelta(seconds=4990)
    return spark.createDataFrame(
        [("203.0.113.9", start, start + dt.timedelta(seconds=600))], "ip string, detected_at timestamp, expires_at timestamp"
    )


def _table_panes(topic):
    decoded = events.valid_events(events.decode_records(topic))
    rows = decoded.select("kafka_partition", "kafka_offset", "ip", "event_time", tick_of(F.col("broker_time"), 10).alias("tick"))
    return stats.pane_stats(rows, events.RECORD_ID)


def _land(topic, folder, where=None):
    part = topic if where is None else topic.where(where)
    part.write.mode("overwrite").parquet(folder)


def test_table_detector_episodes(topic, seeds):
    got = detect.detect_bots(_table_panes(topic), PRODUCTION, seeds).select("ip", F.unix_seconds("detected_at").alias("d")).collect()
    assert sorted((r.ip, r.d - BASE) for r in got) == [("198.51.100.7", 50), ("198.51.100.7", 690)]


def _status_by_hand(topic, seeds):
    """The status line of every tick from the records themselves and the table detector's entries."""
    records = {(r.kafka_partition, r.kafka_offset): r for r in topic.where("topic = 'clicks'").collect()}.values()
    counts, bad = Counter(), Counter()
    for r in records:
        tick = int(r.broker_time.timestamp()) // 10 * 10 + 10
        counts[tick] += 1
        bad[tick] += strict_decode(r.value) is None
    panes = _table_panes(topic)
    written = [r.d for r in detect.detect_bots(panes, PRODUCTION, seeds).select(F.unix_seconds("detected_at").alias("d")).collect()]
    listing = detect.monitor_report(panes, PRODUCTION, seeds, k=1_000_000).select(F.unix_seconds("tick").alias("t"), "kind").collect()
    ips = Counter((r.t, r.kind) for r in listing)
    return [
        (t, counts[t], bad[t], written.count(t), ips[t, "top"], ips[t, "listed"])
        for t in range(min(counts), max(counts) + 601, 10)
    ]
