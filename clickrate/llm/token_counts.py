"""Token counts of texts without their token ids.

Pre-tokens are tokenised by themselves, so a text's count is the sum over its distinct words of
frequency times pieces.  Each task keeps one table of pieces per word, filled once per distinct
word, and looks the frequencies of every document up in it.  Nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from operator import mul

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickrate.llm.pretokens import Memo, for_one_stage, words
from clickrate.session import prepare


class TokenCounter:
    """Counts tokens as the tokenizer in a byte-level BPE ``.json`` file does by default.

    The names of special tokens in a text count as those tokens; none are added.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if type(self.tokenizer.pre_tokenizer).__name__ != "ByteLevel" or self.tokenizer.normalizer is not None:
            raise ValueError("only byte-level BPE tokenizers without a normalizer split at every word")
        special = [regex.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.pieces = Memo(lambda word: self._tokens(" " + word))

    def _tokens(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            first, *rest = words(part)
            frequency = Counter(rest)
            total += self._tokens(first) + sum(map(mul, frequency.values(), map(self.pieces.__getitem__, frequency)))
        return total


@for_one_stage
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; null and empty texts have none.

    An existing column named ``n_tokens`` is replaced.  The driver reads the tokenizer file once.
    """
    spark = prepare(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(definition.value).count).astype("int64")

    return docs.withColumn(n_tokens, counted(F.coalesce(F.col(text), F.lit(""))))
