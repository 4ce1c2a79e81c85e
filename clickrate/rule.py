"""Detection parameters.

A :class:`Rule` holds every setting of the rate detector.  Times are whole
seconds.  An IP is flagged at a tick when its trailing window holds at least
``min_events`` events and ``event_count / span > threshold / window_s``,
evaluated in integers as ``event_count * window_s > threshold * span_s`` so a
zero span (all events in one second) is flagged once the minimum is met.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    slide_s: int = 10
    window_s: int = 600
    threshold: int = 10000
    min_events: int = 1000
    ttl_s: int = 600

    def __post_init__(self) -> None:
        if self.slide_s <= 0 or self.window_s <= 0 or self.ttl_s <= 0:
            raise ValueError("slide_s, window_s and ttl_s must be positive")
        if self.window_s % self.slide_s:
            raise ValueError("window_s must be a multiple of slide_s")
        if self.threshold < 0 or self.min_events < 0:
            raise ValueError("threshold and min_events must not be negative")

    @property
    def panes_per_window(self) -> int:
        """How many consecutive ticks one pane stays in the window."""
        return self.window_s // self.slide_s


# Production settings: 10 s micro-batches, a 10 minute window, 10,000 events
# per window, at least 1,000 events, entries live for 10 minutes.
PRODUCTION = Rule(slide_s=10, window_s=600, threshold=10000, min_events=1000, ttl_s=600)

# Local test settings: a one minute window and a one minute time to live.
LOCAL = Rule(slide_s=10, window_s=60, threshold=1000, min_events=1000, ttl_s=60)

# Scaled settings for sparse, month-long event tables: 6 hour ticks and a
# 3 day window.
SCALED = Rule(slide_s=21600, window_s=259200, threshold=6, min_events=5, ttl_s=259200)

PROFILES = {"production": PRODUCTION, "local": LOCAL, "scaled": SCALED}
