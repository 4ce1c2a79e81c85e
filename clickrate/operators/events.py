"""Record-level jobs: read the click topic, decode wire lines, quarantine the rest.

Decoding is a projection: it runs on the executors next to the scan and
needs no shuffle.  The only shuffle is the removal of export copies, keyed by
``(kafka_partition, kafka_offset)``, which spreads evenly however skewed the
IPs are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrate.functions.wire import encode_line, ip_key, is_canonical, parse_wire, tick_of, wire_fields

CLICKS_TOPIC = "clicks"
RECORD_ID = ["kafka_partition", "kafka_offset"]
RECORD_COLUMNS = ["kafka_partition", "kafka_offset", "key", "value", "broker_time"]
EVENT_COLUMNS = ["event_type", "ip", "event_time", "url"]


def topic_only(records: DataFrame, topic: str = CLICKS_TOPIC) -> DataFrame:
    """Records of one topic, in the record shape of a topic subscription."""
    return records.where(F.col("topic") == F.lit(topic)).select(*RECORD_COLUMNS)


#: Rows that a task compares when copies are removed.
ROWS_PER_TASK = 250_000


def drop_copies(df: DataFrame, keys: list[str], source: DataFrame) -> DataFrame:
    """Remove exact copies of rows identified by ``keys``.

    Hashed once by the identifying keys; ``distinct`` then runs as a hash
    aggregate on that exchange (no sort, no second shuffle).  The number of
    partitions is stated, since adaptive execution would merge them by their
    compressed size, which says little about the rows a task has to hold.  It
    follows from the rows of ``source``, the table that ``df`` is made from;
    counting a Parquet table reads no column.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-source.count() // ROWS_PER_TASK)), *keys).distinct()


def read_click_topic(records: DataFrame, topic: str = CLICKS_TOPIC, columns: list[str] | None = None) -> DataFrame:
    """Each record of the topic once: export copies share partition and offset.

    ``columns`` (the record id is always kept) are selected before the copy
    removal, so its shuffle carries only what the caller needs.
    """
    rows = topic_only(records, topic)
    if columns:
        rows = rows.select(*RECORD_ID, *[c for c in columns if c not in RECORD_ID])
    return drop_copies(rows, RECORD_ID, records)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer partitions.

    Decoding is CPU-bound.  A large input is split by the file scan into far
    more partitions than cores and passes through unchanged; a few small
    files are redistributed round-robin so every core decodes.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def decode_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``event_type, ip, event_time, url, is_valid`` decoded from a wire line column.

    Lines in the canonical compact layout are read by position.  The JSON
    parse of the other lines sits in a generator of exactly one row per input
    row: the optimizer inlines neither projections nor filters through a
    generator, so each line is parsed at most once however many fields and
    checks read the result.
    """
    flagged = df.withColumn("_canonical", is_canonical(F.col(value)))
    parsed = flagged.select(
        "*", F.explode(F.array(parse_wire(F.col(value), F.col("_canonical")))).alias("_parsed")
    )
    fields = wire_fields(F.col("_parsed"), F.col(value), F.col("_canonical"))
    return parsed.select(*df.columns, *[c.alias(name) for name, c in fields.items()])


def decode_records(records: DataFrame, topic: str = CLICKS_TOPIC) -> DataFrame:
    """Every record of the topic with its decoded fields; copies not yet removed."""
    records = topic_only(records, topic)
    if not records.isStreaming:
        records = spread_for_cpu(records)
    return decode_lines(records)


def valid_events(decoded: DataFrame) -> DataFrame:
    """Drop records that failed strict decoding."""
    return decoded.where(F.col("is_valid"))


def decode_topic_events(records: DataFrame, topic: str = CLICKS_TOPIC, columns: list[str] | None = None) -> DataFrame:
    """Typed events of the topic, one per valid record.

    Decoding runs before the copy removal so the shuffle carries only valid,
    decoded rows (and only ``columns`` of them when given); copies are exact,
    so the order does not change the result.
    """
    events = valid_events(decode_records(records, topic)).select(
        "kafka_partition",
        "kafka_offset",
        "event_type",
        "ip",
        "event_time",
        "url",
        F.col("broker_time").alias("arrival_time"),
    )
    if columns:
        events = events.select(*RECORD_ID, *[c for c in columns if c not in RECORD_ID])
    return drop_copies(events, RECORD_ID, records)


def malformed_records(records: DataFrame, topic: str = CLICKS_TOPIC) -> DataFrame:
    """Records that fail strict decoding, unchanged, each record once."""
    rejected = decode_records(records, topic).where(~F.col("is_valid"))
    return drop_copies(rejected.select(*RECORD_COLUMNS), RECORD_ID, records)


def archive_events(archived: DataFrame) -> DataFrame:
    """Archived events with a usable arrival time (event time for older loads)."""
    return archived.withColumn("arrival_time", F.coalesce("arrival_time", "event_time"))


def with_tick(events: DataFrame, slide_s: int, arrival: str = "arrival_time") -> DataFrame:
    """Add the arrival tick: the end of the slide interval the event arrived in."""
    return events.withColumn("tick", tick_of(F.col(arrival), slide_s))


def encode_events(events: DataFrame) -> DataFrame:
    """Compact wire lines for typed events ``(event_type, ip, event_time, url)``."""
    return events.select(
        encode_line(F.col("event_type"), F.col("ip"), F.col("event_time"), F.col("url")).alias("line")
    )


def key_by_ip(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the forwarder's message key taken from the line text."""
    return lines.withColumn("key", ip_key(F.col(value)))


def partition_for_key(key: Column, partitions: int = 3) -> Column:
    """Topic partition for a message key: equal keys share a partition.

    A null key goes to partition 0, as a keyless producer may place it
    anywhere.
    """
    return F.when(key.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int"))
