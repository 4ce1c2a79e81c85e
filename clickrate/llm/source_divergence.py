"""How far the vocabularies of a language's sources lie apart, and which terms set each source apart.

Terms are counted by sorting pointers to their first bytes, straight over the Arrow buffer of a batch of
texts.  The sort is a multikey quicksort with eight bytes as one key: pointers are sorted by their first key,
and only slices of equal keys are sorted by the next one.  In the end equal terms stand next to each other,
so one pass over the runs gives the occurrences and the documents of each term in each source.

Frequencies are whole numbers of parts in a thousand million, and all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrate.session import prepare
from clickrate.sources.store import write_table

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Bytes of text whose pointers are sorted together.
SLICE_BYTES = 8 << 20
#: Cells of the table of terms and sources that are compared at a time.
CELLS = 500_000

#: Terms are runs of ASCII letters and of all characters beyond ASCII.  Every other byte becomes zero.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 0
#: Keeps the first 0 to 8 bytes of a key.
_MASKS = np.array([2**64 - 2 ** (64 - 8 * i) for i in range(9)], np.uint64)

COUNTS = "lang string, source string, term string, n bigint, docs bigint"

#: Reference for ``divergence`` over a table ``documents``.
DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 10),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY ALL),
places AS (SELECT DISTINCT lang, source FROM docs),
found AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (
    SELECT lang, source, coalesce(sum(n), 0)::HUGEINT + 2 * any_value(v) AS total
    FROM places JOIN sizes USING (lang) LEFT JOIN found USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT lang, source, term, coalesce(n, 0) AS n, 1 + 1000000000::HUGEINT * (coalesce(n, 0) + 2) // total AS p
    FROM totals JOIN kept USING (lang) LEFT JOIN found USING (lang, source, term)
), whole AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (sum(n)::HUGEINT + 2) // (sum(sum(n)) OVER (PARTITION BY lang)::HUGEINT + 2 * any_value(v)) AS q
    FROM found JOIN sizes USING (lang) GROUP BY lang, term
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), scored AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
    FROM places a JOIN places b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INTEGER AS rank
FROM scored QUALIFY part = 'pair' OR rank <= 10
"""


def _sorted_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the terms at ``starts``, and whether each differs from the one before it.

    Equal terms keep their order.  ``data`` ends with eight bytes more than the last term.
    """
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))

    def keys(pointers: np.ndarray, depth: int) -> np.ndarray:
        at = np.minimum(starts[pointers] + depth, len(words) - 1)
        return words[at].astype(np.uint64) & _MASKS[np.clip(lengths[pointers] - depth, 0, 8)]

    key = keys(np.arange(len(starts)), 0)
    order = np.argsort(key, kind="stable")
    first = np.ones(len(order), bool)
    first[1:] = key[order[1:]] != key[order[:-1]]
    slices, depth = np.arange(len(order)), 8
    while True:
        # Only slices of several terms, some of them longer, are still open.
        run = np.cumsum(first[slices]) - 1
        longer = np.bincount(run, lengths[order[slices]] > depth) > 0
        slices = slices[(longer & (np.bincount(run) > 1))[run]] if len(slices) else slices
        if not len(slices):
            return order, first
        run, pointers = np.cumsum(first[slices]), order[slices]
        key = keys(pointers, depth)
        within = np.lexsort((key, run))
        order[slices], key = pointers[within], key[within]
        first[slices[1:]] |= key[1:] != key[:-1]
        depth += 8


def _texts_of(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The terms at ``starts`` as an Arrow column."""
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[places]))


def _term_counts(group: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents for every term in every group of texts."""
    wide = pa.types.is_large_string(texts.type)
    ends = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.zeros(ends[-1] - ends[0] + 8, np.uint8)
    if raw is not None:
        data[:-8] = _FOLD[np.frombuffer(raw, np.uint8)[ends[0] : ends[-1]]]
    cut = np.zeros(len(data) + 1, bool)
    cut[ends - ends[0]] = True
    inside = np.concatenate([[False], data != 0])
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut[:-1]))
    lengths = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:-1])) + 1 - starts
    doc = np.searchsorted(ends - ends[0], starts, side="right") - 1
    # Pointers are first dealt by group, so that each run of equal terms is in order of groups and texts.
    dealt = np.argsort(group[doc], kind="stable")
    starts, lengths, doc = starts[dealt], lengths[dealt], doc[dealt]
    order, first = _sorted_pointers(data, starts, lengths)
    doc = doc[order]
    first[1:] |= group[doc[1:]] != group[doc[:-1]]
    new_doc = first.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    runs = np.flatnonzero(first)
    docs = np.add.reduceat(new_doc.astype(np.int64), runs) if len(runs) else runs
    return group[doc[runs]], _texts_of(data, starts[order[runs]], lengths[order[runs]]), np.diff(np.append(runs, len(order))), docs


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in COUNTS.split(", ")]
    for batch in batches:
        lang, source = (column.dictionary_encode() for column in batch.columns[:2])
        pairs = lang.indices.to_numpy().astype(np.int64) * max(1, len(source.dictionary)) + source.indices.to_numpy()
        known, group = np.unique(pairs, return_inverse=True)
        size = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.searchsorted(size, np.arange(SLICE_BYTES, size[-1] if len(size) else 0, SLICE_BYTES))
        bounds = np.unique(np.concatenate([[0], cuts, [len(size)]]))
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            groups, terms, n, docs = _term_counts(group[start:stop], batch.column(2).slice(start, stop - start))
            code = known[groups]
            columns = [
                lang.dictionary.take(pa.array(code // max(1, len(source.dictionary)))), source.dictionary.take(pa.array(code % max(1, len(source.dictionary)))),
                terms, pa.array(n.astype(np.int64)), pa.array(docs.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names)


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: how often each term occurs in each source, and in how many documents."""
    texts = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    return texts.mapInArrow(_counted, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + 10^9 (n + 2) / total``, rounded down, by long division so that no product overflows."""
    left, share = n + 2, 0
    for _ in range(3):
        share = share * 1000 + left * 1000 // total
        left = left * 1000 % total
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Comparison:
    """Sums over all terms for the pairs of one language's sources, and the terms that set each source apart."""

    def __init__(self, sources: list[str], totals: list[int], size: int):
        self.sources, self.names = sources, pa.array(sources, pa.string())
        self.totals, self.total = np.array(totals, np.int64) + 2 * size, sum(totals) + 2 * size
        self.apart = np.zeros((len(sources), len(sources)), np.int64)

    def add(self, terms: pa.Array, counts: pa.Array) -> Iterator[tuple[str, str, str, int]]:
        """Take terms with their counts by source; gives the best terms among them of each source."""
        found = counts.flatten()
        n = np.zeros((len(terms), len(self.sources)), np.int64)
        places = pc.index_in(found.field("source"), value_set=self.names).to_numpy()
        n[pc.list_parent_indices(counts).to_numpy(), places] = found.field("n").to_numpy()
        p, q = shares(n, self.totals), shares(n.sum(1), self.total)
        for i in range(len(self.sources) - 1):
            sums = distance(p[:, i + 1 :], p[:, i : i + 1]).sum(0)
            self.apart[i, i + 1 :] += sums
            self.apart[i + 1 :, i] += sums
        for i, source in enumerate(self.sources):
            rows = np.flatnonzero((n[:, i] > 0) & (p[:, i] > q))
            value = distance(p[rows, i], q[rows])
            if len(rows) > TOP_TERMS:
                best = value >= np.partition(value, -TOP_TERMS)[-TOP_TERMS]
                rows, value = rows[best], value[best]
            yield from zip([source] * len(rows), ["term"] * len(rows), terms.take(pa.array(rows)).to_pylist(), value.tolist())

    def pairs(self) -> Iterator[tuple[str, str, str, int]]:
        for i, j in zip(*np.nonzero(self.apart)):
            yield self.sources[i], "pair", self.sources[j], int(self.apart[i, j])


def divergence(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language by the terms found in at least ten of the language's documents.

    A term's share in a source is ``p = 1 + 10^9 (n + 2) / (N + 2 V)`` with ``n`` of the ``N`` occurrences of
    all ``V`` terms.  Two shares are ``(p - q)^2 / (p + q)`` apart.  Returns ``lang, source, part, item, value,
    rank``: in part ``pair`` the sum over all terms for every other source of the language, in part ``term``
    the ten terms furthest above their share in the whole language.  Ranks go down by value, then by name.

    ``docs`` holds ``lang, source, text``; nulls count as empty, other columns are ignored.  A source without
    any term is compared like the others; with no terms at all, every value is 0.  The driver holds one total
    for each source, of which the result has a row for every pair.
    """
    spark = prepare(docs.sparkSession)
    terms = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    terms = write_table(spark, terms.where(F.col("docs") >= LEAST_DOCUMENTS).select("lang", "term", "counts"), "terms-by-source")
    named = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    totals = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    places = write_table(spark, named.join(totals, ["lang", "source"], "left").select("lang", "source", F.coalesce("n", F.lit(0)).alias("n")), "source-totals")
    sizes = dict(terms.groupBy("lang").count().collect())
    sources: dict[str, list[tuple[str, int]]] = {}
    for lang, source, n in sorted(places.collect()):
        sources.setdefault(lang, []).append((source, n))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, Comparison] = {}

        def packed(lang: str, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            columns = list(zip(*rows))
            if columns:
                kinds = pa.string(), pa.string(), pa.string(), pa.int64()
                arrays = [pa.array([lang] * len(columns[0]), pa.string()), *(pa.array(c, k) for c, k in zip(columns, kinds))]
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "source", "part", "item", "value"])

        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                names, numbers = zip(*sources[lang])
                comparison = by_lang.setdefault(lang, Comparison(list(names), list(numbers), sizes[lang]))
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                step = max(1, CELLS // len(names))
                for start in range(0, len(own), step):
                    part = own.take(pa.array(range(start, min(start + step, len(own)))))
                    yield from packed(lang, comparison.add(part.column("term"), part.column("counts")))
        for lang, comparison in by_lang.items():
            yield from packed(lang, comparison.pairs())

    values = terms.mapInArrow(compared, "lang string, source string, part string, item string, value bigint")
    others = places.select("lang", F.col("source").alias("item"))
    pairs = places.join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    scored = values.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return scored.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
