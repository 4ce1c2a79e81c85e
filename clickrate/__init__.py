"""Rate-limit bot detection for click streams on Spark.

Decode JSON click and impression events, aggregate them per IP over sliding
windows, flag addresses that exceed a rate limit, and keep them on an
expiring blocklist that suppresses their later traffic.  The same operators
run on tables and on Structured Streaming.
"""

from clickrate.rule import LOCAL, PRODUCTION, SCALED, Rule

__all__ = ["Rule", "PRODUCTION", "LOCAL", "SCALED"]
