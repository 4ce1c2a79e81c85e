"""Personal data in texts: certain matches, and further candidates judged by boosted trees.

Four strict patterns with checks (address parts, Luhn digits, number lengths) give the base spans.  They
take the longest match and drop it if its check fails, so a phone number that stands next to a card
number is lost.  Generators with high recall therefore propose further, overlapping spans.  Boosted trees
judge them by format and context.  They are fitted on the candidates whose truth the strict patterns tell,
counted in cells of equal features over all documents, and applied as a column expression.  National phone
numbers and addresses such as ``name (at) host (dot) org`` are in notations that no strict pattern matches.
That says nothing about their truth, so they are judged like strict ones in the same context.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrate.session import prepare

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns.  Possessive quantifiers and the look-behind change no match; they keep long texts linear.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Proposals of high recall, by kind.
GENERATORS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:"
    r"\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{1,63}+){1,8}+|"
    r"\x20?@\x20?[A-Za-z0-9-]{1,63}+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{1,63}+){1,8}+)",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}+(?![0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{2,7}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9A-Za-z])",
}
CUES = r"(?i)(?:phone|tel|call|mobile|fax|mail|contact|card|visa|pay|address|host|server|ip)[^\p{L}]*$"
PHONE_CUES = r"(?i)(?:phone|tel|call|mobile|fax)[^\p{L}]*$"
CONTEXT = 16
#: Items summed at once, and characters of a text looked at around a candidate; candidates are shorter.
BLOCK, STRETCH = 64, 1024
#: Notations of a candidate.  The unknown one comes first, so that a split that sets loose ones apart leaves it with the strict ones.
OTHER, STRICT, LOOSE = range(3)
#: Of equally good splits the first feature's is taken; the notation leads, as the others can only stand in for it.
FEATURES = ("notation", "kind", "digits", "check", "before", "after", "cue")
PRECISION = 0.9

NO_SPANS = "array<struct<start:int,end:int,kind:int,value:string,rank:double>>"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def sums_before(numbers: Column) -> Column:
    """The sum of all items before each one.  Blocks of items are summed first, as a text may have very many."""

    def within(blocks: Column, totals: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, k: _bound(
            _total(F.slice(totals, F.lit(1), k)), lambda before: F.transform(block, lambda _, i: before + _total(F.slice(block, F.lit(1), i))))))

    cut = lambda ns: F.transform(F.sequence(F.lit(0), F.floor((F.size(ns) - 1) / BLOCK).cast("int")), lambda k: F.slice(ns, k * BLOCK + 1, F.lit(BLOCK)))
    return _bound(numbers, lambda ns: _bound(cut(ns), lambda blocks: _bound(F.transform(blocks, _total), lambda totals: within(blocks, totals))))


def matches(text: Column, pattern: str, kind: int) -> Column:
    """The non-overlapping matches of a pattern with their places in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(values: Column, gaps: Column) -> Column:
        def span(value: Column, i: Column, before: Column) -> Column:
            start = F.get(before, i) + F.length(F.get(gaps, i))
            return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), F.lit(kind).alias("kind"), value.alias("value"), F.lit(1.0).alias("rank"))

        lengths = F.transform(values, lambda v, i: F.length(v) + F.length(F.get(gaps, i)))
        return _bound(sums_before(lengths), lambda before: F.transform(values, lambda v, i: span(v, i, before)))

    return _bound(found, lambda values: F.when(
        F.size(values) > 0, _bound(F.split(text, pattern, -1), lambda gaps: placed(values, gaps))).otherwise(F.array().cast(NO_SPANS)))


def overlapping(spans: Column, span: Column) -> Column:
    """Those of ``spans``, which are in order and apart from each other, that share a character with ``span``."""

    def count(holds) -> Column:
        """How many spans a condition holds for that holds up to some span only, by halving steps."""
        return F.aggregate(F.array(*(F.lit(1 << bit) for bit in range(29, -1, -1))), F.lit(0), lambda at, step: F.when(
            F.coalesce(holds(F.get(spans, at + step - 1)), F.lit(False)), at + step).otherwise(at))

    few = F.filter(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
    many = _bound(count(lambda s: s["end"] <= span["start"]), lambda first: F.slice(spans, first + 1, count(lambda s: s["start"] < span["end"]) - first))
    return F.when(F.size(spans) <= 16, few).otherwise(many)


def _of_all_kinds(spans: Column, span: Column) -> Column:
    return F.concat(*(overlapping(F.get(spans, i), span) for i in range(len(KINDS))))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""

    def weighed(total: Column, pair: Column) -> Column:
        doubled = pair["digit"] * (1 + pair["place"] % 2)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    each = F.transform(F.split(F.reverse(digits(value)), ""), lambda d, i: F.struct(d.try_cast("int").alias("digit"), i.alias("place")))
    return F.aggregate(F.filter(each, lambda p: p["digit"].isNotNull()), F.lit(0), weighed) % 10 == 0


def valid(span: Column, kind: str) -> Column:
    value, n = span["value"], F.length(digits(span["value"]))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        return n.between(14, 19) & luhn(value)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def base_spans(text: Column, kind: str) -> Column:
    """All strict matches of one kind; ``rank`` is 0 for those that fail their check."""
    return F.transform(
        matches(text, BASE[kind], KINDS.index(kind)),
        lambda s: s.withField("rank", F.when(valid(s, kind), F.lit(1.0)).otherwise(F.lit(0.0))),
    )


def _character(text: Column) -> Column:
    """Class of a neighbouring character: none or space, digit, letter, other."""
    return F.when(text.rlike(r"^\s*$"), 0).when(text.rlike("[0-9]"), 1).when(text.rlike(r"\p{L}"), 2).otherwise(3)


def notation(span: Column, earlier: Column) -> Column:
    """Whether a candidate is written as strict patterns ask, well formed in another way, or loosely.

    Loose are addresses with bare spaces, and phone numbers of digits and spaces alone that no word announces.
    """
    value = span["value"]
    hidden = value.rlike(r"[(\[](?:at|dot)[)\]]")
    email = F.when(hidden & value.rlike(r"[A-Za-z]{2}$") & ~value.rlike(r"\.\x20|@\x20|\x20[.@]"), OTHER).when(hidden | value.contains(" "), LOOSE)
    phone = F.when(value.startswith("+"), STRICT).when(value.rlike(r"[().-]") | earlier.rlike(PHONE_CUES), OTHER).otherwise(LOOSE)
    return F.coalesce(F.when(span["kind"] == KINDS.index("email"), email).when(span["kind"] == KINDS.index("phone"), phone), F.lit(STRICT))


def described(stretches: Column, span: Column) -> Column:
    """The format and context features of a candidate, each a small whole number.

    ``stretches`` is the text cut into pieces of equal length, so that a place far into it is found at once.
    """
    number = F.floor(span["start"] / STRETCH).cast("int")
    first = F.greatest(number - 1, F.lit(0))
    near = F.array_join(F.slice(stretches, first + 1, F.lit(3)), "")
    return _bound(near, lambda text: _described(text, span, first * STRETCH))


def _described(text: Column, span: Column, offset: Column) -> Column:
    value = span["value"]
    check = F.coalesce(*(F.when(span["kind"] == i, valid(span, kind)) for i, kind in enumerate(KINDS)))
    earlier = F.substring(text, F.greatest(span["start"] - offset + 1 - CONTEXT, F.lit(1)), F.least(span["start"], F.lit(CONTEXT)))
    later = F.substring(text, span["end"] - offset + 1, F.lit(2))
    # A phone number without a country code counts as if it had one of one digit.
    country = ((span["kind"] == KINDS.index("phone")) & ~value.startswith("+")).cast("int")
    return F.struct(
        notation(span, earlier).alias("notation"),
        span["kind"].alias("kind"),
        (F.length(digits(value)) + country).alias("digits"),
        check.cast("int").alias("check"),
        _character(F.right(earlier, F.lit(1))).alias("before"),
        _character(later).alias("after"),
        earlier.rlike(CUES).cast("int").alias("cue"),
    )


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``__base``, the strict matches of each kind, and ``__candidates``, the proposals of each kind with features.

    ``truth`` of a candidate is 1 if it is a valid strict match, null if it lies in a failed one or is well
    formed in a notation that strict patterns can't match, else 0.
    """
    none = F.array(*(F.array().cast(NO_SPANS) for _ in KINDS))
    hint = F.col("text").rlike("[0-9@]|[(\\[]at[)\\]]")
    every = F.array(*(base_spans(F.col("text"), kind) for kind in KINDS))
    proposed = F.array(*(matches(F.col("text"), pattern, KINDS.index(kind)) for kind, pattern in GENERATORS.items()))
    stretches = F.regexp_extract_all(F.col("text"), F.lit(f"(?s).{{1,{STRETCH}}}"), F.lit(0))

    def truth(span: Column, over: Column) -> Column:
        same = F.exists(over, lambda b: (b["rank"] == 1) & (b["kind"] == span["kind"]) & (b["start"] == span["start"]) & (b["end"] == span["end"]))
        return F.when(same, 1).when(F.exists(over, lambda b: b["rank"] == 1), 0).when(
            F.exists(over, lambda b: (b["rank"] == 0) & ((b["start"] < span["start"]) | (b["end"] > span["end"]))), F.lit(None).cast("int")).otherwise(0)

    def judged(span: Column, base: Column, pieces: Column) -> Column:
        return _bound(described(pieces, span), lambda features: F.struct(
            span.alias("span"), features.alias("features"),
            F.when(features["notation"] != OTHER, _bound(_of_all_kinds(base, span), lambda over: truth(span, over))).alias("truth")))

    candidates = _bound(F.struct(F.col("__base").alias("base"), stretches.alias("pieces")), lambda known: F.transform(
        F.when(hint, proposed).otherwise(none), lambda spans: F.transform(spans, lambda span: judged(span, known["base"], known["pieces"]))))
    return docs.withColumn("__base", F.when(hint, every).otherwise(none)).withColumn("__candidates", candidates)


@dataclass
class BoostedTrees:
    """Trees of depth two over whole-number features; scores are log odds."""

    prior: float = 0.0
    trees: list[tuple] = field(default_factory=list)
    #: The least score that is accepted, by kind.  Kinds without any known candidate accept all.
    thresholds: dict[int, float] = field(default_factory=dict)

    def accepts(self, kind: Column, score: Column) -> Column:
        return score >= F.get(F.array(*(F.lit(self.thresholds.get(i, -math.inf)) for i in range(len(KINDS)))), kind)

    @staticmethod
    def _value(tree, features):
        while isinstance(tree, tuple):
            name, most, low, high = tree
            tree = low if features[name] <= most else high
        return tree

    def score(self, features: dict[str, int]) -> float:
        return self.prior + sum(self._value(tree, features) for tree in self.trees)

    def column(self, features: Column) -> Column:
        def value(tree) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(float(tree))
            name, most, low, high = tree
            return F.when(features[name] <= most, value(low)).otherwise(value(high))

        return reduce(lambda a, b: a + b, map(value, self.trees), F.lit(float(self.prior)))


def _tree(cells: list[tuple[dict, float, float]], depth: int):
    """The split with the largest gain over ``(features, gradient, curvature)``, down to ``depth``."""

    def gain(rows) -> float:
        return sum(r[1] for r in rows) ** 2 / (sum(r[2] for r in rows) + 1)

    best = None
    for name in FEATURES if depth else ():
        for most in sorted({row[0][name] for row in cells})[:-1]:
            sides = [r for r in cells if r[0][name] <= most], [r for r in cells if r[0][name] > most]
            gained = sum(map(gain, sides)) - gain(cells)
            if gained > 1e-6 and (best is None or gained > best[0]):
                best = gained, name, most, sides
    if best is None:
        return 0.3 * sum(r[1] for r in cells) / (sum(r[2] for r in cells) + 1)
    _, name, most, (low, high) = best
    return name, most, _tree(low, depth - 1), _tree(high, depth - 1)


def boost(cells: list[tuple[dict[str, int], int, int]], rounds: int = 20) -> BoostedTrees:
    """Fit on cells ``(features, positives, total)`` and set a threshold for each kind.

    It is the lowest score such that the kind's candidates of every score from there on are right often enough.
    """
    positives, total = sum(c[1] for c in cells), sum(c[2] for c in cells)
    model = BoostedTrees(math.log((positives + 1) / (total - positives + 1)))
    for _ in range(rounds if 0 < positives < total else 0):
        slopes = []
        for features, right, n in cells:
            p = 1 / (1 + math.exp(-model.score(features)))
            slopes.append((features, right - n * p, n * p * (1 - p)))
        model.trees.append(_tree(slopes, 2))
    by_score: dict[tuple[int, float], list[int]] = {}
    for features, right, n in cells:
        known = by_score.setdefault((features["kind"], round(model.score(features), 6)), [0, 0])
        known[0], known[1] = known[0] + right, known[1] + n
    for kind in {kind for kind, _ in by_score}:
        model.thresholds[kind] = math.inf
        for (_, score), (right, n) in sorted((item for item in by_score.items() if item[0][0] == kind), reverse=True):
            if right < PRECISION * n:
                break
            model.thresholds[kind] = score - 1e-5
    return model


def fit(docs: DataFrame) -> BoostedTrees:
    """Fit on the candidates of all documents, counted by their features (a few hundred cells at most)."""
    known = with_spans(docs).select(F.explode(F.flatten("__candidates")).alias("c")).where("c.truth IS NOT NULL")
    cells = known.groupBy(*(F.col(f"c.features.{name}").alias(name) for name in FEATURES)).agg(
        F.sum("c.truth").alias("right"), F.count(F.lit(1)).alias("n"))
    return boost([({name: row[name] for name in FEATURES}, row["right"], row["n"]) for row in cells.collect()])


def find(docs: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add ``base`` (valid strict matches) and ``spans`` (these and the accepted candidates).

    Both hold ``start, end, kind, value, rank`` in order of start and kind; places are in code points, the
    end exclusive.  An accepted candidate is left out if it overlaps a base span or a better candidate.
    Null and empty texts have no spans.  Columns named ``base`` or ``spans`` are replaced.
    """
    prepare(docs.sparkSession)
    docs = docs.drop("base", "spans").withColumn("text", F.coalesce("text", F.lit("")))
    model = model or fit(docs)
    ordered = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"], s["value"], s["rank"])))
    better = lambda a, b: F.struct(a["rank"], a["end"] - a["start"], -a["start"], -a["kind"]) > F.struct(b["rank"], b["end"] - b["start"], -b["start"], -b["kind"])
    valid_ones = F.transform("__base", lambda spans: F.filter(spans, lambda b: b["rank"] == 1))
    scored = F.transform("__candidates", lambda cs: F.transform(cs, lambda c: c["span"].withField("rank", model.column(c["features"]))))

    def accepted(base: Column) -> Column:
        return F.transform(scored, lambda cs: F.filter(cs, lambda c: model.accepts(c["kind"], c["rank"]) & (F.size(_of_all_kinds(base, c)) == 0)))

    def best(candidates: Column) -> Column:
        return F.filter(F.flatten(candidates), lambda c: ~F.exists(_of_all_kinds(candidates, c), lambda d: better(d, c)))

    found = _bound(valid_ones, lambda base: F.struct(F.flatten(base).alias("base"), _bound(accepted(base), best).alias("extra")))
    found = with_spans(docs).withColumn("__found", found)
    return found.withColumn("base", ordered(F.col("__found.base"))).withColumn(
        "spans", ordered(F.concat("__found.base", "__found.extra"))).drop("__base", "__candidates", "__found")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
