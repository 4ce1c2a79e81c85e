"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

BPE has a local test for correctness: a token sequence is the encoding of its bytes
exactly if every two neighbours are the encoding of their own joined bytes.  Each
prefix of a pre-token therefore has one valid last token.  ``last_tokens`` stores it
per prefix, which makes appends exact (the table is continued) and edits local (the
table is recomputed from the edit until it agrees with the old one again).
"""

from __future__ import annotations

import base64
import struct

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrate.llm.pretokens import Memo, for_one_stage, pre_tokens, words
from clickrate.session import prepare

ID_TYPE = np.dtype("<u4")


class PrefixEncoder:
    """Encodes the bytes of one pre-token at a time with a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        #: Finds all tokens that end at each byte; its keys hold one character for each byte.
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.pairs = Memo(self._compatible, limit=500_000)
        self.halves: dict[int, tuple[int, int] | None] = {}

    def _merged(self, data: bytes, below: int) -> list[bytes]:
        """BPE by its definition: join the neighbours of lowest rank, while that is under ``below``."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, below) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best >= below:
                break
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one; none for a single byte."""
        if token not in self.halves:
            data = self.tokens[token]
            parts = self._merged(data, below=token)
            self.halves[token] = tuple(self.ranks[p] for p in parts) if len(data) > 1 else None
        return self.halves[token]

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens, side by side, are the encoding of their joined bytes.

        Merges happen in the order of their ranks, the leftmost first.  Undoing them from the last one
        shows every pair that met at the boundary; none may have been due before the merge undone next.
        """
        (a, b), due = pair, len(self.tokens)
        while self.ranks.get(self.tokens[a] + self.tokens[b], due) >= due:
            if a > b and (parts := self._halves(a)):
                due, a = a, parts[1]
            elif parts := self._halves(b):
                due, b = b + 1, parts[0]
            else:
                return True
        return False

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``data``; ``known`` holds the first ones, which are kept."""
        last, pairs = list(known or ()), self.pairs
        solved = len(last)
        for end, (token, length) in self.endings.iter(data.decode("latin-1"), max(0, solved + 1 - self.longest)):
            if end == solved and (end < length or pairs[last[end - length], token]):
                last.append(token)
                solved += 1
        return last

    def edited(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """``data`` with ``new`` in place of ``[start:stop]``, and its table.

        Entries before the edit stay.  After it, entries are recomputed until as many in a row as the
        longest token has bytes agree with the old ones; all later entries then agree as well.
        """
        after = data[:start] + new + data[stop:]
        shift, table, agreed = len(new) - (stop - start), last[:start], 0
        while len(table) < len(after):
            table = self.last_tokens(after[: len(table) + self.longest], table)
            tail = range(max(start + len(new), len(table) - self.longest), len(table))
            agreed = sum(table[i] == last[i - shift] for i in tail)
            if agreed == self.longest:
                return after, table + last[len(table) - shift :]
        return after, table

    def token_ids(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, pieces: list[str]) -> bytes:
        """The packed ids of pre-tokens, each encoded by itself."""
        ids: list[int] = []
        for piece in pieces:
            data = piece.encode("utf-8", "surrogatepass")
            whole = self.ranks.get(data)
            ids += [whole] if whole is not None else self.token_ids(self.last_tokens(data))
        return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes whole texts, each distinct word once while its table has room."""

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder
        self.words = Memo(self._word)

    def _word(self, word: str) -> bytes:
        first, *rest = pre_tokens(" " + word)
        return self.words[first[1:]] + self.encoder.encode(rest) if rest else self.encoder.encode([first])

    def encode(self, text: str) -> bytes:
        first, *rest = words(text)
        return self.encoder.encode(pre_tokens(first)) + b"".join(map(self.words.__getitem__, rest))


def parse_ranks(raw: bytes) -> dict[bytes, int]:
    """The lines of a rank file: a token in base 64, a space, its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines())}


@for_one_stage
def _encoder(raw: bytes) -> TextEncoder:
    return TextEncoder(PrefixEncoder(parse_ranks(raw)))


@for_one_stage
def _tokens(raw: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(raw).items()}


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as packed little-endian unsigned 32-bit integers.

    Each pre-token is encoded by itself, without special tokens.  A null or empty text gives an empty
    value.  An existing column named ``ids`` is replaced.  The rank file is read once, by the driver.
    """
    spark = prepare(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(_encoder(ranks.value).encode)

    # Spark repeats a deterministic function inside every other one that takes its result, such as the decoder.
    return docs.withColumn(ids, encoded.asNondeterministic()(F.coalesce(F.col(text), F.lit(""))))


def decode(docs: DataFrame, ranks_path: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give null."""
    spark = prepare(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def decoded(packed: pd.Series) -> pd.Series:
        token = _tokens(ranks.value).__getitem__
        return packed.map(lambda p: None if p is None else b"".join(map(token, np.frombuffer(p, ID_TYPE).tolist())))

    return docs.withColumn(data, decoded(F.col(ids)))
