"""Faults of logged conversations, and the cheapest edits that mend them.

A sound conversation is one optional system turn and then pairs of a user and an assistant turn.  Its turns
are aligned with the role initials of every such conversation of a length that can still win: a
Wagner-Fischer table whose cells outside a band can't be part of a cheapest alignment, as a plan without
shifts is known to cost less.  Of equally cheap edits the first in ASCII order are taken.

Conversations are read turn by turn, in runs of at most ``RUN_TURNS`` turns.  A run is aligned for each role
that it may start after and end with, and the runs' results are joined, so that even the longest
conversation needs no more memory than its own list of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrate.session import prepare

RUN_TURNS = 256
WHITE_SPACE = " \t\n\x0b\f\r"
#: Costs of an edit; a truncated turn that stays costs one more.
RENAME, DELETE, INSERT = 2, 3, 2
NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
LEGAL = {"su", "ua", "au"}

AUDIT_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)
NO_MATCH = float("inf")


def _suffix_costs(signs: str, last: str, band: int) -> list[list[float]]:
    """``cost[i][k]``: the cheapest way to turn ``signs[i:]`` into ``k`` alternating roles, the last one ``last``."""
    n, left = len(signs), 0
    cost = [[NO_MATCH] * (n + band + 2) for _ in range(n + 1)]
    for i in range(n, -1, -1):
        sign = signs[i] if i < n else "b"
        stays = sign not in "bd"
        left += stays
        for k in range(max(0, left - band), left + band + 1):
            best = cost[i + 1][k] + DELETE if i < n else (0 if k == 0 else NO_MATCH)
            if k:
                best = min(best, cost[i][k - 1] + INSERT)
                if stays:
                    fits = (sign.lower() == last) == bool(k % 2) and sign.lower() in "ua"
                    best = min(best, cost[i + 1][k - 1] + sign.isupper() + (0 if fits else RENAME))
            cost[i][k] = best
    return cost


def _edits(signs: str, last: str, cost: list[list[float]], i: int, k: int) -> str:
    """The first of the cheapest edits in ASCII order that lead from cell ``(i, k)`` to the end."""
    edits = []
    while i < len(signs) or k:
        if i < len(signs) and cost[i][k] == cost[i + 1][k] + DELETE:
            edits.append("D")
            i += 1
        elif k and cost[i][k] == cost[i][k - 1] + INSERT:
            edits.append("I")
            k -= 1
        else:
            wanted = last if k % 2 else "ua"[last == "u"]
            edits.append("K" if signs[i].lower() == wanted else "R")
            i, k = i + 1, k - 1
    return "".join(edits)


@lru_cache(20_000)
def alignments(signs: str, start: str) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a run of turns, as ``(cost, edits)`` for each role initial it can end with.

    ``signs`` has a letter for each turn: ``s``, ``u``, ``a`` or ``o`` (other) for its role, a capital if it is
    truncated, ``b`` for blank and ``d`` for duplicate turns, which have to go.  ``start`` is the initial of
    the role before the run, empty at the start of a conversation.
    """
    stay = [sign.lower() for sign in signs if sign not in "bd"]
    # Renaming every turn out of step is a known plan.  It takes at most one insertion at either end more.
    known = min(sum(role != phase[i % 2] for i, role in enumerate(stay)) for phase in ("ua", "au"))
    found = {start: (DELETE * len(signs), "D" * len(signs))}
    first = NEXT_ROLE[start][0]

    def offer(end: str, price: float, edits: Callable[[], str]) -> None:
        if end not in found or price < found[end][0]:
            found[end] = (int(price), edits())
        elif price == found[end][0]:
            found[end] = min(found[end], (int(price), edits()))

    systems = [i for i, sign in enumerate(signs) if sign in "sS"] if start == "" else []
    for i in systems:
        rest = len(signs) - i - 1
        offer("s", DELETE * (i + rest) + signs[i].isupper(), lambda: "D" * i + "K" + "D" * rest)
    for last in "ua":
        cost = _suffix_costs(signs, last, known + 2)
        openings = [(0, 0, "", first)] + [(i + 1, DELETE * i + signs[i].isupper(), "D" * i + "K", "u") for i in systems]
        for i, spent, before, opening in openings:
            lengths = range(1 if opening == last else 2, len(cost[i]), 2)
            least = min((cost[i][k] for k in lengths), default=NO_MATCH)
            for k in lengths if least < NO_MATCH else ():
                if cost[i][k] == least:
                    offer(last, spent + least, lambda: before + _edits(signs, last, cost, i, k))
    return found


class Audit:
    """Faults and cheapest edits of one conversation, whose turns are added in order."""

    def __init__(self) -> None:
        self.plans: dict[str, tuple[int, str]] = {"": (0, "")}
        self.signs: list[str] = []
        self.faults = {"b": 0, "d": 0, "truncated": 0}
        self.illegal = self.distinct = 0
        self.initial = self.least = self.most = None

    def add(self, turn: int | None, initial: str, sign: str) -> None:
        if len(self.signs) == RUN_TURNS:
            self._join()
        self.signs.append(sign)
        fault = "truncated" if sign.isupper() else sign
        if fault in self.faults:
            self.faults[fault] += 1
        if self.initial is not None:
            self.illegal += self.initial + initial not in LEGAL
        self.initial = initial
        if turn is not None and turn != self.most:
            self.distinct += 1
            self.least, self.most = turn if self.least is None else self.least, turn

    def _join(self) -> None:
        plans: dict[str, tuple[int, str]] = {}
        for start, (spent, edits) in self.plans.items():
            for end, (cost, more) in alignments("".join(self.signs), start).items():
                plan = (spent + cost, edits + more)
                plans[end] = min(plans.get(end, plan), plan)
        self.plans, self.signs = plans, []

    def result(self) -> tuple:
        self._join()
        gaps = self.most - self.least + 1 - self.distinct if self.distinct else 0
        return gaps, *self.faults.values(), self.illegal, *min(self.plans[end] for end in ("", "a") if end in self.plans)


def _described(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


ORDER = ["turn", "role", "digest"]


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in AUDIT_SCHEMA.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()]
    current, audit, done = None, None, []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*done), types)], names)

    for batch in batches:
        for conv_id, turn, initial, sign in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is None or conv_id != current:
                if audit is not None:
                    done.append((current, *audit.result()))
                current, audit = conv_id, Audit()
            audit.add(turn, initial, sign)
        if done:
            yield packed()
            done = []
    if audit is not None:
        done.append((current, *audit.result()))
        yield packed()


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and last one; the number of
    ``blank``, ``duplicate`` (same role and text as an earlier turn) and ``truncated`` turns (without a closing
    mark), each turn counted by its first fault; ``illegal``, the neighbours whose roles can't follow each
    other; ``cost`` and ``audit``, one letter for each edit: Keep, Rerole, Delete or Insert.

    Turns are taken by number, null first; those of one number by role and content.  A null role or text
    counts as one space.  Rows without a ``conv_id`` are one conversation.  Other columns are ignored.
    """
    prepare(turns.sparkSession)
    body = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit("o"))
    sign = F.when(body == "", F.lit("b")).when(~F.right(body, F.lit(1)).isin(".", "!", "?"), F.upper(role)).otherwise(role)
    # Dealt by conversation once; the search for duplicates and the reading order then only sort.
    rows = _described(turns).select("conv_id", "turn", "role", "digest", initial.alias("initial"), sign.alias("sign")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    repeated = (F.row_number().over(same) > 1) & (F.col("sign") != "b")
    rows = rows.withColumn("sign", F.when(repeated, F.lit("d")).otherwise(F.col("sign")))
    return rows.sortWithinPartitions("conv_id", *ORDER).select("conv_id", "turn", "initial", "sign").mapInArrow(_audited, AUDIT_SCHEMA)


def _mended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv_id, role, text)`` of the turns that stay or are added; ``(conv_id, None, None)`` opens a conversation."""
    current, edits, before = None, "", ""
    at = 0

    def added() -> Iterator[tuple]:
        nonlocal at, before
        while edits[at : at + 1] == "I":
            role = NEXT_ROLE[before]
            at, before = at + 1, role[0]
            yield current, role, ""

    for batch in batches:
        for conv_id, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                yield from added()
                current, edits, before, at = conv_id, audit, "", 0
                yield current, None, None
                continue
            yield from added()
            edit, at = edits[at], at + 1
            if edit != "D":
                role = role if edit == "K" else NEXT_ROLE[before]
                before = role[0]
                yield current, role, text
    yield from added()


def _in_order(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation in order, behind a row that holds its audit."""
    rows = _described(turns).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.isnull("audit"), *ORDER).select("conv_id", "audit", "role", "text")


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The mended turns (``conv_id, turn, role, text``), numbered from 0, by the edits in ``audits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turn = [], 0
        for conv_id, role, text in _mended(batches):
            if role is None:
                turn = 0
                continue
            rows.append((conv_id, turn, role, text))
            turn += 1
            if len(rows) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["conv_id", "turn", "role", "text"])
                rows = []
        if rows:
            kinds = pa.int64(), pa.int64(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", "turn", "role", "text"])

    return _in_order(turns, audits).mapInArrow(run, "conv_id bigint, turn bigint, role string, text string")


def transcript_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the SHA-256 of each mended transcript, its ``role:text`` joined by line feeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, digest, opened = [], [], None, False
        for conv_id, role, text in _mended(batches):
            if role is None:
                if digest is not None:
                    digests.append(digest.hexdigest())
                digest, opened = hashlib.sha256(), False
                ids.append(conv_id)
                continue
            digest.update(f"{chr(10) if opened else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            opened = True
        if digest is not None:
            digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])

    return _in_order(turns, audits).mapInArrow(run, "conv_id bigint, repaired_sha256 string")
