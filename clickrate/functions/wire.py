"""Column expressions for the JSON wire format of click events.

A wire line is one JSON object whose members ``type``, ``ip``, ``unix_time``
and ``url`` are JSON strings; ``unix_time`` holds epoch seconds as decimal
digits.  Everything here is a built-in Spark expression, so decoding and
encoding run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two event types the wire format knows, spelled exactly as on the wire.
EVENT_TYPES = ("click", "impression")

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the
# range a timestamp can hold.
MIN_EPOCH_S = -62135596800
MAX_EPOCH_S = 253402300799

# An optional sign, then ASCII digits only; \A and \z so that neither a
# leading nor a trailing line break slips through.
EPOCH_DIGITS = r"\A[+-]?[0-9]+\z"

# The forwarder's key: the first "ip": in the line, then the text between
# the next two double quotes.  No JSON parsing.
IP_KEY_PATTERN = r'"ip":[^"]*"([^"]*)"'

WIRE_FIELDS = ("type", "ip", "unix_time", "url")

# A compact line in the writer's own layout whose strings hold no quote,
# backslash or control character.  Such a line is valid JSON with exactly the
# four members, and splitting it on double quotes puts type, ip, unix_time
# and url at fixed positions, with nothing to unescape.
CANONICAL_LINE = (
    r'\A\{"type":"(?:click|impression)","ip":"[^"\\\x00-\x1f]*",'
    r'"unix_time":"[+-]?[0-9]+","url":"[^"\\\x00-\x1f]*"\}\z'
)
CANONICAL_POSITIONS = {"type": 3, "ip": 7, "unix_time": 11, "url": 15}


def _member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def _member_is_string(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant")) == F.lit("STRING")


def _single_object(value: Column) -> Column:
    """True when nothing but JSON white space follows the first JSON value.

    The variant parser stops after the first complete value.  Wrapped in an
    array, trailing text must be a ``]`` or further elements; wrapped as an
    object member, it must be a ``}`` or further members.  Only white space
    passes both.
    """
    as_array = F.json_array_length(F.concat(F.lit("["), value, F.lit("]")))
    as_member = F.json_object_keys(F.concat(F.lit('{"a":'), value, F.lit("}")))
    return (as_array == 1) & as_member.isNotNull()


def is_canonical(value: Column) -> Column:
    """True for lines in the compact canonical layout (see ``CANONICAL_LINE``)."""
    return F.coalesce(value.rlike(CANONICAL_LINE), F.lit(False))


def parse_wire(value: Column, canonical: Column | None = None) -> Column:
    """The line parsed as a JSON variant; null when it is not JSON, or when canonical.

    Canonical lines need no parser: their fields are read by position.
    """
    parsed = F.try_parse_json(value)
    return parsed if canonical is None else F.when(~canonical, parsed)


def _in_range(digits: Column) -> tuple[Column, Column]:
    seconds = F.when(digits.rlike(EPOCH_DIGITS), digits.try_cast("bigint"))
    return seconds, F.coalesce(seconds.between(MIN_EPOCH_S, MAX_EPOCH_S), F.lit(False))


def wire_fields(v: Column, value: Column, canonical: Column | None = None) -> dict[str, Column]:
    """Decoded fields and ``is_valid`` from a parsed line ``v`` and its text ``value``.

    ``is_valid`` is true exactly when the line is one JSON object (JSON white
    space around it allowed) whose members ``type``, ``ip``, ``unix_time`` and
    ``url`` are JSON strings, the last of repeated members counting; ``type``
    is ``click`` or ``impression``; ``unix_time`` is an optional sign and
    ASCII digits within the timestamp range.  ``ip`` and ``url`` are kept
    exactly as unescaped.  The fields of an invalid line are unspecified.

    With ``canonical`` (see :func:`is_canonical`), canonical lines are read
    by position and only the others use the parsed variant.  The costly
    trailing-text check comes last, so generated code only runs it for
    non-canonical lines that passed every other check.
    """
    kind = _member(v, "type")
    seconds, in_range = _in_range(_member(v, "unix_time"))
    valid = (
        v.isNotNull()
        & kind.isin(*EVENT_TYPES)
        & _member_is_string(v, "type")
        & _member_is_string(v, "ip")
        & _member_is_string(v, "unix_time")
        & _member_is_string(v, "url")
        & in_range
        & _single_object(value)
    )
    fields = {
        "event_type": kind,
        "ip": _member(v, "ip"),
        "event_time": F.timestamp_seconds(F.when(in_range, seconds)),
        "url": _member(v, "url"),
        "is_valid": F.coalesce(valid, F.lit(False)),
    }
    if canonical is None:
        return fields
    parts = F.split(value, '"')
    fast_seconds, fast_in_range = _in_range(parts[CANONICAL_POSITIONS["unix_time"]])
    fast = {
        "event_type": parts[CANONICAL_POSITIONS["type"]],
        "ip": parts[CANONICAL_POSITIONS["ip"]],
        "event_time": F.timestamp_seconds(F.when(fast_in_range, fast_seconds)),
        "url": parts[CANONICAL_POSITIONS["url"]],
        "is_valid": fast_in_range,
    }
    return {name: F.when(canonical, fast[name]).otherwise(fields[name]) for name in fields}


def epoch_seconds_text(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down, as decimal text."""
    return F.unix_seconds(ts).cast("string")


def encode_line(event_type: Column, ip: Column, event_time: Column, url: Column) -> Column:
    """Compact wire line ``{"type":..,"ip":..,"unix_time":"..","url":..}``.

    ``to_json`` writes the members in struct order with no white space, and
    escapes only the quote, the backslash and control characters.
    """
    return F.to_json(
        F.struct(
            event_type.alias("type"),
            ip.alias("ip"),
            epoch_seconds_text(event_time).alias("unix_time"),
            url.alias("url"),
        )
    )


def ip_key(value: Column) -> Column:
    """The message key a text-matching forwarder sets: see ``IP_KEY_PATTERN``."""
    return F.when(value.rlike(IP_KEY_PATTERN), F.regexp_extract(value, IP_KEY_PATTERN, 1))


def tick_of(arrival: Column, slide_s: int) -> Column:
    """End of the ``slide_s`` interval an arrival falls in: ``slide*(floor(a/slide)+1)``.

    Integer microsecond arithmetic, exact for arrivals before 1970 too.
    """
    slide_us = F.lit(slide_s * 1_000_000)
    us = F.unix_micros(arrival)
    return F.timestamp_micros(us - F.pmod(us, slide_us) + slide_us)
