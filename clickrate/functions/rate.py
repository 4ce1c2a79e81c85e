"""Column expressions of the rate rule over window statistics.

Window statistics carry ``event_count``, ``first_seen`` and ``last_seen``
(earliest and latest event time in the window).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrate.rule import Rule


def span_seconds(first_seen: str = "first_seen", last_seen: str = "last_seen") -> Column:
    """Event-time span of a window in whole seconds."""
    return F.unix_seconds(F.col(last_seen)) - F.unix_seconds(F.col(first_seen))


def is_bot(rule: Rule, count: str = "event_count") -> Column:
    """The rate rule in integers: enough events and strictly above the limit.

    ``count / span > threshold / window`` becomes
    ``count * window > threshold * span``, which also flags a zero span.
    """
    n = F.col(count)
    return (n >= F.lit(rule.min_events)) & (
        n * F.lit(rule.window_s) > F.lit(rule.threshold) * span_seconds()
    )


def rate_per_ms(count: str = "event_count", span_ms: str = "span_ms") -> Column:
    """Events per millisecond of span; positive infinity for a zero span."""
    return F.when(F.col(span_ms) == 0, F.lit(float("inf"))).otherwise(
        F.col(count).cast("double") / F.col(span_ms).cast("double")
    )
