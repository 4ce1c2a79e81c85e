"""The detector over a generic product-events table, under the scaled profile.

The table ``events(event_id, ts, user_id, event_type, value, props)`` is
adapted to wire events: ``click`` stays a click, ``view`` becomes an
impression, other types are dropped; the address is ``10.a.b.c`` from the
three low bytes of ``user_id``; rows without a user or a time are dropped,
as they cannot be attributed; the event time is ``ts`` (UTC) rounded down
to the second and arrives at once.  Month-long sparse data needs the scaled
profile (6 hour ticks, 3 day window, 6 events per window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrate.operators import detect as dt
from clickrate.operators import events as ev
from clickrate.operators import stats as st
from clickrate.rule import SCALED, Rule
from clickrate.sources import tables


def _octet(shift: int):
    return F.shiftright(F.col("user_id"), shift).bitwiseAND(F.lit(255)).cast("string")


def adapt_events(events: DataFrame) -> DataFrame:
    """Wire events ``event_type, ip, event_time, arrival_time`` from product events."""
    kind = F.when(F.col("event_type") == "click", "click").when(F.col("event_type") == "view", "impression")
    ip = F.concat(F.lit("10."), _octet(16), F.lit("."), _octet(8), F.lit("."), _octet(0))
    t = F.date_trunc("second", F.col("ts").cast("timestamp"))
    return (
        events.select(kind.alias("event_type"), ip.alias("ip"), t.alias("event_time"))
        .where(F.col("event_type").isNotNull() & F.col("ip").isNotNull() & F.col("event_time").isNotNull())
        .withColumn("arrival_time", F.col("event_time"))
    )


def shared_panes(spark: SparkSession, folder: str, rule: Rule = SCALED) -> DataFrame:
    events = adapt_events(tables.read_table(spark, folder, "events"))
    return st.pane_stats(ev.with_tick(events, rule.slide_s))


def window_flags_shared_events(spark: SparkSession, folder: str, rule: Rule = SCALED) -> DataFrame:
    return st.flagged_windows(shared_panes(spark, folder, rule), rule).select(*st.STATS_COLUMNS)


def detect_bots_shared_events(spark: SparkSession, folder: str, rule: Rule = SCALED) -> DataFrame:
    entries = dt.detect_bots(shared_panes(spark, folder, rule), rule)
    return entries.select("ip", "detected_at", "last_seen", "expires_at")


# Reference SQL (DuckDB, the events table as a view) for the scaled-profile jobs above.

WINDOW_FLAGS_SHARED_EVENTS_SQL = """
WITH e AS (
  SELECT '10.' || ((user_id >> 16) & 255) || '.' || ((user_id >> 8) & 255) || '.' || (user_id & 255) AS ip,
         epoch_us(ts) // 1000000 AS s
  FROM events WHERE event_type IN ('click', 'view') AND user_id IS NOT NULL AND ts IS NOT NULL
),
p AS (SELECT ip, (s // 21600 + 1) * 21600 AS tick, count(*) AS n, min(s) AS lo, max(s) AS hi FROM e GROUP BY ALL),
w AS (SELECT ip, tick + k * 21600 AS tick, sum(n) AS n, min(lo) AS lo, max(hi) AS hi
      FROM p, range(12) r(k) GROUP BY ALL)
SELECT ip, make_timestamptz(tick * 1000000) AS tick, n::BIGINT AS event_count,
       make_timestamptz(lo * 1000000) AS first_seen, make_timestamptz(hi * 1000000) AS last_seen
FROM w WHERE n >= 5 AND n * 259200 > 6 * (hi - lo)
"""

DETECT_BOTS_SHARED_EVENTS_SQL = """
WITH RECURSIVE timed AS (
  SELECT '10.' || ((user_id >> 16) & 255) || '.' || ((user_id >> 8) & 255) || '.' || (user_id & 255) AS ip,
         epoch_us(ts) // 1000000 AS s, (epoch_us(ts) // 1000000 // 21600 + 1) * 21600 AS tick
  FROM events WHERE event_type IN ('click', 'view') AND user_id IS NOT NULL AND ts IS NOT NULL
), episodes(ip, detected_at, last_seen) AS (
  SELECT DISTINCT ip, 0::BIGINT, 0::BIGINT FROM timed
  UNION ALL
  SELECT ip, min(t), arg_min(hi, t)
  FROM (
    SELECT e.ip, e.tick + k * 21600 AS t, count(*) AS n, min(s) AS lo, max(s) AS hi
    FROM episodes p JOIN timed e ON e.ip = p.ip AND e.tick >= p.detected_at + 259200, range(12) r(k)
    GROUP BY 1, 2
  )
  WHERE n >= 5 AND n * 259200 > 6 * (hi - lo)
  GROUP BY ip
)
SELECT ip, make_timestamptz(detected_at * 1000000) AS detected_at, make_timestamptz(last_seen * 1000000) AS last_seen,
       make_timestamptz((detected_at + 259200) * 1000000) AS expires_at
FROM episodes WHERE detected_at > 0
"""
