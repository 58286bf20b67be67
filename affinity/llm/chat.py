"""Chat formatting with loss masks aligned by character offsets.

A conversation is rendered whole as

    <|turn|>ROLE<|says|>TEXT<|end|>  for every turn,

encoded once with offsets, and the sorted character spans of the trained turns are
intersected with the token spans by binary search. The three marks are tokens of
their own, so no token reaches over the edge of a text. A backslash put into every
``<|`` of roles and texts keeps them from looking like a mark, and is taken out
again on reading.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Characters encoded at once, as encodings take far more memory than their texts.
ENCODED_CHARS = 1_000_000
FORMATTED = "text string, input_ids array<int>, loss_mask array<tinyint>, loss_spans array<struct<start:int,stop:int>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def chat_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(m, normalized=False) for m in (TURN, SAYS, END)])
    return tokenizer


def render(turns: list[tuple[str, str]], trained_role: str) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the character spans of the trained texts, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role == trained_role and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def mask_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[dict[str, int]]]:
    """Per token, 1 inside a span, else 0; and the characters that the masked tokens of each span cover.

    ``offsets`` holds the (start, end) of every token, ascending.
    """
    mask = np.zeros(len(offsets), np.int8)
    covered = []
    if spans:
        edges = np.array(spans)
        first = np.searchsorted(offsets[:, 0], edges[:, 0], side="left")
        last = np.searchsorted(offsets[:, 1], edges[:, 1], side="right")
        for start, stop in zip(first, last):
            mask[start:stop] = 1
            covered.append({"start": int(offsets[start, 0]), "stop": int(offsets[stop - 1, 1])})
    return mask, covered


def portions(rendered: Iterable[tuple[str, list]], chars: int = ENCODED_CHARS) -> Iterator[list[tuple[str, list]]]:
    """Consecutive rendered conversations, each portion closed once it holds ``chars`` characters."""
    portion, held = [], 0
    for item in rendered:
        portion.append(item)
        held += len(item[0])
        if held >= chars:
            yield portion
            portion, held = [], 0
    if portion:
        yield portion


def format_conversations(conversations: DataFrame, tokenizer_path: str, trained_role: str = "assistant") -> DataFrame:
    """One row per conv_id: text, input_ids, loss_mask (1 on tokens of ``trained_role``'s texts) and loss_spans.

    ``conversations`` has a row per turn (conv_id, turn, role, text), taken in order of
    turn, then role and text; repeated rows are repeated turns. Null roles and texts
    count as empty; a null turn comes first; rows with a null conv_id form one
    conversation. ``loss_spans`` are the characters (start, stop) that runs of masked
    tokens cover. Further columns are not used.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = conversations.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(FORMATTED)
    def formatted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = chat_tokenizer(spec.value)
        for batch in batches:
            for portion in portions(render([(t["role"], t["text"]) for t in turns], trained_role) for turns in batch):
                rows = []
                for (text, spans), encoded in zip(portion, tokenizer.encode_batch([r[0] for r in portion],
                                                                                  add_special_tokens=False)):
                    mask, covered = mask_tokens(np.array(encoded.offsets).reshape(-1, 2), spans)
                    rows.append((text, np.array(encoded.ids, np.int32), mask, covered))
                yield pd.DataFrame(rows, columns=["text", "input_ids", "loss_mask", "loss_spans"])

    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return (conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", formatted("turns").alias("f")).select("conv_id", "f.*"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    turns = F.split(text, re.escape(TURN))
    return F.transform(F.slice(turns, 2, F.size(turns)), lambda t: F.struct(
        unescape(F.substring_index(t, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, SAYS, -1), END, 1)).alias("text")))


def loss_texts(text: Column, spans: Column) -> Column:
    """The trained texts under the loss mask, unescaped, in order."""
    return F.transform(spans, lambda s: unescape(F.substring(text, s["start"] + 1, s["stop"] - s["start"])))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what reads back from its formatted text and loss mask: turns, trained text and lengths."""
    turns = F.col("turns")
    read = formatted.select("conv_id", "text", read_turns(F.col("text")).alias("turns"),
                            F.array_join(loss_texts(F.col("text"), F.col("loss_spans")), "").alias("loss"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))
