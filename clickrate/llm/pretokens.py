"""The split of a text into pre-tokens that byte-level BPE vocabularies share."""

from __future__ import annotations

import re
from collections.abc import Callable

import regex
from pyspark import TaskContext

PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: A space before a non-space always starts a pre-token, whatever comes before it.
WORD_START = regex.compile(r" (?=\S)")
UNEVEN_SPACE = re.compile(r" (?:\s|$)")


def words(text: str) -> list[str]:
    """``text`` cut at the spaces that start a pre-token, without those spaces.

    Pre-tokens never cross such a cut, so each word with its space can be handled, and its result
    reused, by itself.  Cutting is many times faster than matching the pattern all along the text.
    """
    return WORD_START.split(text) if UNEVEN_SPACE.search(text) else text.split(" ")


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of ``text`` in order; joined, they give the text back."""
    return PATTERN.findall(text)


class Memo(dict):
    """Results of ``compute`` by word, kept for the first ``limit`` short keys.

    Frequent words turn up early, so a full table still answers most lookups
    while its memory stays bounded.
    """

    def __init__(self, compute: Callable, limit: int = 700_000, longest: int = 32):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.limit and len(key) <= self.longest:
            self[key] = value
        return value


_tables: dict = {}


def drop_earlier_tables() -> None:
    """Free the tables that this worker built for another stage.

    Spark keeps Python workers for the stages that follow, whose memory they share.
    """
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if _tables.get("stage") != stage:
        _tables.clear()
        _tables["stage"] = stage


def for_one_stage(build: Callable) -> Callable:
    """Keep what ``build`` returns for an argument until the worker turns to another stage."""

    def kept(argument):
        drop_earlier_tables()
        if (build, argument) not in _tables:
            _tables[build, argument] = build(argument)
        return _tables[build, argument]

    return kept
