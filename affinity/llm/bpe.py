"""Byte-level BPE encoding and decoding with a tokenization automaton.

The automaton accepts exactly the token sequences that BPE produces. It starts with
one arc per byte and grows by one merge gadget per merge (u, v) -> w, in order:

* every state with an arc u gets an arc w;
* the state behind w has the arcs that the state behind v has;
* the state behind u loses its arc v.

A full table would have one row and one column per token (2.5 billion arcs for
50,000 merges), so the gadgets are compiled to three arrays (birth, left part, right
part) and the merge table; an arc's entry is worked out from them when first
needed and kept in the transition table. Every prefix of a word has exactly one
accepted path, so encoding follows the longest allowed arc and steps back where it
leads to no end. Decoding emits the arcs' labels.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space by Unicode's property of that name.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Encoded words and arcs that a worker remembers.
CACHE = 400_000


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else U+0100 onwards."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _word_pattern(letter: str, number: str, sign: str, space: str, other: str) -> re.Pattern:
    return re.compile(f" ?{letter}+|'(?:[stmd]|re|ve|ll)| ?{number}+| ?{sign}+|{space}+(?!{other})|{space}+")


@lru_cache(maxsize=1)
def word_splitter():
    """A function that splits texts into words, as byte-level BPE vocabularies of this family do.

    Words are letters, numbers or other signs (each with one space before them),
    English contractions and white space. The standard library's patterns have no
    Unicode categories. Its own classes agree with them unless a text holds unusual
    numbers or separators; such texts take a slower pattern that lists the ranges.
    """
    ranges = {"L": [], "Nd": [], "N": []}
    for kind, run in groupby(range(sys.maxunicode + 1), lambda c: unicodedata.category(chr(c))):
        points = list(run)
        kind = kind if kind == "Nd" else kind[0]
        if kind in ranges:
            ranges[kind].append(f"\\U{points[0]:08x}-\\U{points[-1]:08x}")
    letters, decimals, numbers = ("".join(r) for r in ranges.values())
    usual = _word_pattern(r"[^\W\d_]", r"\d", r"(?:[^\s\w]|_)", r"\s", r"\S").findall
    exact = _word_pattern(f"[{letters}]", f"[{decimals}{numbers}]", f"[^{SPACES}{letters}{decimals}{numbers}]",
                          f"[{SPACES}]", f"[^{SPACES}]").findall
    unusual = re.compile(f"[\x1c-\x1f{numbers}]").search
    return lambda text: (exact if unusual(text) else usual)(text)


class EncodedWords(dict):
    """The ids of words seen so far, as bytes of 32-bit integers; encodes a word when first asked for it."""

    def __init__(self, automaton: TokenizationAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHE:
            self.clear()
        ids = self[word] = array("i", self.automaton.encode_word(word.encode())).tobytes()
        return ids


class TokenizationAutomaton:
    """Compiled from the JSON of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        to_byte = printable_bytes()
        vocab = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = [b""] * (max([*vocab.values(), *specials.values()]) + 1)
        for label, i in [*vocab.items(), *((s.encode(), i) for s, i in specials.items())]:
            self.labels[i] = label
        self.specials = {s: np.int32(i).tobytes() for s, i in specials.items()}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")")
        self.split = word_splitter()

        size = len(self.labels)
        self.birth, self.left, self.right = [0] * size, [0] * size, [0] * size
        self.merges: dict[tuple[int, int], int] = {}
        self.arcs: dict[int, bool] = {}
        self.size = size
        # Labels of the arcs that leave the first state.
        self.first = {label: i for label, i in vocab.items() if len(label) == 1}
        for rank, merge in enumerate(spec["model"]["merges"], 1):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            a, b = (bytes(to_byte[c] for c in p) for p in parts)
            u, v, w = vocab[a], vocab[b], vocab[a + b]
            if a in self.first and b in self.first and self._follows(u, v, rank - 1):
                self.birth[w], self.left[w], self.right[w] = rank, u, v
                self.first[a + b] = w
            self.merges[u, v] = rank
        # Longest label by its first three bytes.
        self.longest: dict[bytes, int] = {}
        for label in self.first:
            self.longest[label[:3]] = max(len(label), self.longest.get(label[:3], 0))
        self.words = EncodedWords(self)

    def _follows(self, x: int, y: int, rank: int) -> bool:
        """Whether the state behind ``x`` has an arc ``y`` once the gadgets up to ``rank`` are in place."""
        birth = self.birth
        while True:
            if self.merges.get((x, y), rank + 1) <= rank:
                return False
            born_x, born_y = birth[x], birth[y]
            if born_y >= born_x:
                if not born_y:
                    return True
                rank, y = born_y, self.left[y]
            else:
                rank, x = born_x - 1, self.right[x]

    def _arc(self, x: int, y: int) -> bool:
        key = x * self.size + y
        found = self.arcs.get(key)
        if found is None:
            if len(self.arcs) > 4 * CACHE:
                self.arcs.clear()
            found = self.arcs[key] = self._follows(x, y, len(self.merges))
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """The one accepted path that spells ``word``."""
        first, longest, end = self.first, self.longest, len(word)
        path: list[int] = []
        starts, tries = [0], [longest.get(word[:3], 2)]
        dead = set()
        while starts[-1] < end:
            at = starts[-1]
            length = min(tries[-1], end - at)
            while length:
                token = first.get(word[at:at + length])
                if token is not None and at + length not in dead and (not path or self._arc(path[-1], token)):
                    break
                length -= 1
            if length:
                tries[-1] = length - 1
                path.append(token)
                starts.append(at + length)
                tries.append(longest.get(word[at + length:at + length + 3], 2))
            else:
                dead.add(at)
                starts.pop(), tries.pop(), path.pop()
        return path

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; strings of special tokens in it become those tokens."""
        if not text:
            return np.empty(0, np.int32)
        parts = self.special.split(text) if self.specials else [text]
        return np.frombuffer(b"".join(self.specials[p] if i % 2 else b"".join(map(self.words.__getitem__, self.split(p)))
                                      for i, p in enumerate(parts)), np.int32)

    def decode(self, ids) -> str:
        """The text that the arcs' labels spell; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


def _shared_automaton(df: DataFrame, tokenizer_path: str):
    with open(tokenizer_path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``ids`` (array<int>), the tokens of the whole ``text``.

    Only the submitting machine reads ``tokenizer_path``. Null and empty texts have an
    empty list. Other columns are kept; an own column ``ids`` is replaced.
    """
    spec = _shared_automaton(docs, tokenizer_path)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = TokenizationAutomaton(spec.value)
        for texts in batches:
            found = [automaton.encode(t.as_py()) for t in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    return docs.withColumn("ids", ids("text"))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``ids`` spell; null and empty lists give an empty text."""
    spec = _shared_automaton(encoded, tokenizer_path)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = TokenizationAutomaton(spec.value)
        for lists in batches:
            yield pa.array([automaton.decode(ids.values.to_numpy().tolist() if ids.is_valid else ())
                            for ids in lists], pa.string())

    return encoded.withColumn("decoded", text("ids"))
