"""Token counts of a SentencePiece vocabulary with a whole-token shortcut.

No piece of the vocabulary holds a space after another character, and a character
that no piece holds (such as a line feed) is never merged. Merges therefore stay
within pre-tokens: runs of spaces with the word behind them. Which vocabulary
strings encode alone as exactly one token is proven once, before the job; texts
are then counted by looking their pre-tokens up, and only those that are not
whole tokens are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Pre-tokens whose merged count a worker remembers.
CACHE = 400_000


class WholeTokenCounter:
    """Counts tokens of texts; built from the bytes of a SentencePiece model file."""

    def __init__(self, model: bytes):
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.merger.id_to_piece(i) for i in range(self.merger.get_piece_size())
                  if not (self.merger.is_control(i) or self.merger.is_unknown(i) or self.merger.is_byte(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces) or any("\n" in p for p in pieces):
            raise ValueError("pieces of this vocabulary cross word boundaries")
        strings = [p.replace(SPACE, " ") for p in pieces]
        self.whole = {s: 1 for s, n in zip(strings, self.merged(strings)) if n == 1}
        self.known = dict(self.whole)
        self.split = re.compile(r" *[^ \n]+| +|\n").findall

    def merged(self, strings: list[str]) -> list[int]:
        """Token count of each string by merging; a line feed before it bars merges with the leading space."""
        return [len(ids) - 2 for ids in self.merger.encode(["\n" + s for s in strings], num_threads=1)]

    def count(self, text: str | None) -> int:
        """Tokens of the whole text as the library's ``encode`` gives them; 0 for a null or empty text."""
        if not text:
            return 0
        words = self.split(" " + text.replace(SPACE, " "))
        unknown = [w for w in set(words) if w not in self.known]
        if unknown:
            if len(self.known) > len(self.whole) + CACHE:
                self.known = dict(self.whole)
                unknown = list(set(words) - self.known.keys())
            self.known.update(zip(unknown, self.merged(unknown)))
        return sum(map(self.known.__getitem__, words))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``).

    Only the submitting machine reads ``model_path``; the model reaches the workers by
    broadcast. Null texts count as empty ones: 0 bytes, 0 tokens. Other columns are
    kept; own columns of the three names are replaced.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = WholeTokenCounter(model.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    counted = docs.withColumn("n_tokens", tokens("text"))
    return counted.withColumns({"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
                                "over_limit": F.col("n_tokens") > limit})
