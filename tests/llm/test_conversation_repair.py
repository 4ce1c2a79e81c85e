"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

import hashlib
import random
import re
from functools import cache

import pytest

from clickrate.llm import conversation_repair
from clickrate.llm.conversation_repair import alignments, audit_conversations, repair_conversations, transcript_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def cheapest(signs):
    """The cheapest edits by trying every one at every turn, with at most three insertions in a row."""

    @cache
    def search(i, before):
        options = [(0, "")] if i == len(signs) and before[:1] in ("", "a") else []
        following = {"": "u", "s": "u", "u": "a", "a": "u"}[before[:1]]
        if len(before) < 4:
            options.append(add(2, "I", search(i, following + "+" * (before.count("+") + 1))))
        if i < len(signs):
            options.append(add(3, "D", search(i + 1, before[:1])))
            role, cut = signs[i].lower(), int(signs[i].isupper())
            if role not in "bd":
                if role == following or role == "s" and not before:
                    options.append(add(cut, "K", search(i + 1, role)))
                options.append(add(2 + cut, "R", search(i + 1, following)))
        return min(options, default=(10**9, ""))

    def add(cost, edit, rest):
        return rest[0] + cost, edit + rest[1]

    return search(0, "")


def test_edits_equal_a_search_through_all_of_them():
    draw = random.Random(5)
    for _ in range(1500):
        signs = "".join(draw.choice("suaoSUAbduuaa") for _ in range(draw.randrange(1, 11)))
        found = alignments(signs, "")
        assert min(found[end] for end in ("", "a") if end in found) == cheapest(signs), signs


def plain_audit(rows):
    """One conversation audited turn by turn, as the definition of each fault reads."""
    seen, signs, initials = set(), "", []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        sign = role[:1] if role[:1] in ("s", "u", "a") else "o"
        sign = "b" if not body else "d" if (role, text) in seen else sign if body[-1] in ".!?" else sign.upper()
        seen.add((role, text))
        signs += sign
        initials.append(role[:1])
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    cost, audit = cheapest(signs)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    kept, left = [], list(rows)
    for edit in audit:
        role, text = left.pop(0)[1:] if edit != "I" else ("", "")
        wanted = "assistant" if kept and kept[-1].startswith("u") else "user"
        if edit != "D":
            kept.append(f"{role if edit == 'K' else wanted}:{text}")
    transcript = "\n".join(kept)
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in kept))
    return (gaps, signs.count("b"), signs.count("d"), sum(map(str.isupper, signs)), illegal, cost, audit), transcript


@pytest.mark.parametrize("run_turns", [256, 3])
def test_audits_and_transcripts_equal_a_plain_version(spark, run_turns, monkeypatch):
    draw = random.Random(8)
    texts = ["Yes.", "No!", "What", " ", "", "Étrange?", "a.\n", "long " * 3000 + "end."]
    rows = [(None, 0, "user", "Hi."), (-1, None, None, None), (-1, None, "user", "Hi."), (-1, None, "user", "Hi.")]
    for conv_id in range(120):
        for turn in range(draw.randrange(1, 11)):
            if draw.random() < 0.9:
                rows += [(conv_id, turn, draw.choice(["user", "assistant", "user", "assistant", "system", "tool"]), draw.choice(texts))] * draw.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS audit", "2 AS digest")
    monkeypatch.setattr(conversation_repair, "RUN_TURNS", run_turns)
    if run_turns == 3:
        audits = {}
        for conv_id in {row[0] for row in rows}:
            audit = conversation_repair.Audit()
            own = sorted([(t, r or " ", x or " ") for c, t, r, x in rows if c == conv_id], key=lambda r: (r[0] is not None, r[0] or 0))
            seen = set()
            for turn, role, text in own:
                sign = role[0] if role[0] in "sua" else "o"
                body = text.strip()
                audit.add(turn, role[0], "b" if not body else "d" if (role, text) in seen else sign if body[-1] in ".!?" else sign.upper())
                seen.add((role, text))
            audits[conv_id] = audit.result()
            assert audits[conv_id] == plain_audit(own)[0]
        return
    audits = audit_conversations(turns)
    digests = {r.conv_id: r.repaired_sha256 for r in transcript_digests(turns, audits).collect()}
    mended = {}
    for row in sorted(repair_conversations(turns, audits).collect(), key=lambda r: (repr(r.conv_id), r.turn)):
        mended.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    found = audits.collect()
    assert len(found) == len({row[0] for row in rows})
    for conv_id, *audit in found:
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv_id]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
        expected, transcript = plain_audit(own)
        assert tuple(audit) == expected
        assert "\n".join(mended.get(conv_id, [])) == transcript
        assert digests[conv_id] == hashlib.sha256(transcript.encode()).hexdigest()


def test_no_turns_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(none).count() == 0
    assert transcript_digests(none, audit_conversations(none)).count() == 0
