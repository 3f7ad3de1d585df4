"""Token counts of whole texts without encoding most of their words."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tokens import PieceEncoder


def single_tokens(tokenizer_json: str) -> frozenset[str]:
    """Every piece of text known to be exactly one token, found before any corpus is read.

    Candidates are the vocabulary's own strings, also after a blank and with a capital, as they
    occur in texts.  A candidate counts only if the tokenizer itself encodes it alone as one token.
    """
    from tokenizers import Tokenizer, decoders

    tokenizer = Tokenizer.from_str(tokenizer_json)
    text_of, suffix = decoders.ByteLevel().decode, getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    words = {text_of([token.removesuffix(suffix)]).strip() for token in tokenizer.get_vocab(with_added_tokens=False)}
    cased = {form for word in words if word and "�" not in word for form in (word, word.capitalize())}
    candidates = [blank + form for form in cased for blank in ("", " ")]
    encoded = tokenizer.encode_batch_fast(candidates, add_special_tokens=False)
    return frozenset(text for text, found in zip(candidates, encoded) if len(found) == 1)


class TokenCounter(dict):
    """Number of tokens by piece: proven single tokens from the start, merged pieces as they are met.

    At most about ``max_pieces`` merged ones are kept; beyond that they are forgotten and merged again.
    """

    def __init__(self, tokenizer_json: str, singles: frozenset[str], max_pieces: int = 500_000):
        super().__init__(dict.fromkeys(singles, 1))
        self._singles, self._limit = singles, len(singles) + max_pieces
        self._encoder = PieceEncoder(tokenizer_json, max_pieces=20_000)

    def __missing__(self, piece: str) -> int:
        count = self[piece] = len(self._encoder.ids(piece)) // 4
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > self._limit:
            self.clear()
            self.update(dict.fromkeys(self._singles, 1))
        return sum(map(self.__getitem__, self._encoder.pieces(text)))


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str, singles: frozenset[str]) -> TokenCounter:
    return TokenCounter(tokenizer_json, singles)


def token_count(spark: SparkSession, text: str | Column, tokenizer_json: str) -> Column:
    """How many tokens the tokenizers library gives for a text, without begin or end tokens.

    Pieces proven to be single tokens (see ``single_tokens``) are only looked up; merging is left to
    the rest.  A special token's string in a text is that token, as the library has it.
    Null and empty texts have none.
    """
    shared = spark.sparkContext.broadcast((tokenizer_json, single_tokens(tokenizer_json)))

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(*shared.value)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count((F.col(text) if isinstance(text, str) else text).cast("string"))
