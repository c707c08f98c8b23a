"""Format conversations for training, with a loss mask on assistant texts.

A conversation is rendered as one string and encoded once. The tokenizer's
offsets and the sorted spans of assistant texts then meet by binary search,
which gives the loss mask. Markers are special tokens, so no token lies across
a marker; control strings inside texts are escaped and can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
FORMATTED = "conv_id {}, piece int, n_turns int, text string, input_ids array<int>, loss_mask array<boolean>, loss_spans array<int>"

_OPENING, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    """``text`` without ``<|``: a backslash more between the two characters."""
    return _OPENING.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The string for (role, text) turns, and where its assistant texts start and end."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + MIDDLE, escape(text)
        if role == "assistant" and body:
            starts.append(at + len(head))
            ends.append(starts[-1] + len(body))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), starts, ends


def loss_mask(offsets: np.ndarray, starts: list[int], ends: list[int]) -> np.ndarray:
    """True for tokens (rows of start and end) that overlap one of the sorted spans."""
    if not len(starts) or not len(offsets):
        return np.zeros(len(offsets), bool)
    span = np.searchsorted(np.array(starts), offsets[:, 1], "left") - 1  # the last that begins before the token's end
    return (span >= 0) & (np.array(ends)[span] > offsets[:, 0])


def masked_spans(offsets: np.ndarray, mask: np.ndarray) -> list[int]:
    """Start, end, start, end, ... of the text that masked tokens cover."""
    spans: list[int] = []
    for a, b in offsets[mask].tolist():
        if spans and a <= spans[-1]:
            spans[-1] = max(spans[-1], b)
        else:
            spans += [a, b]
    return spans


def format_conversations(turns: DataFrame, tokenizer: str, max_chars: int = 4_000_000) -> DataFrame:
    """A row for each conversation: text, input_ids, loss_mask and the spans of
    text under the mask, from rows of conv_id, turn, role and text.

    ``tokenizer`` is the content of a tokenizer file. NULL roles and texts count
    as empty, NULL ids as one conversation; equal turn numbers are ordered by
    role and text, and repeated rows are turns of their own. A conversation
    beyond ``max_chars`` comes in several pieces, cut between turns, so that
    memory stays bounded; since markers bound all tokens, its ids are those of
    the whole.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    spark = turns.sparkSession
    model = spark.sparkContext.broadcast(tokenizer)  # a vocabulary file: a few MB

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer
        tokens = Tokenizer.from_str(model.value)
        tokens.add_special_tokens([START, MIDDLE, END])
        now, held, size, piece = None, [], 0, 0

        def row() -> tuple:
            text, starts, ends = render(held)
            code = tokens.encode(text, add_special_tokens=False)
            at = np.array(code.offsets, np.int64).reshape(-1, 2)
            mask = loss_mask(at, starts, ends)
            return (None if now == "" else int(now) if kind in ("bigint", "int") else now, piece, len(held), text,
                    code.ids, mask.tolist(), masked_spans(at, mask))

        for batch in batches:
            out = []
            for conv, role, text in zip(batch["conv"], batch["role"], batch["text"]):
                if held and (conv != now or size > max_chars):
                    out.append(row())
                    piece, held, size = piece + 1 if conv == now else 0, [], 0
                now = conv
                held.append((role, text))
                size += len(text)
            if out:
                yield pd.DataFrame(out, columns=names)
        if held:
            yield pd.DataFrame([row()], columns=names)

    schema = FORMATTED.format(kind)
    names = [x.split()[0] for x in schema.split(", ")]
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = turns.select(empty("conv_id").alias("conv"), "turn", empty("role"), empty("text"))
    return (rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select("conv", "role", "text")
            .mapInPandas(formatted, schema))


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from ``format_conversations``: for each
    conversation the hash of its turns, the size and hash of the text under the
    loss mask, and the length of the formatted text.

    Pieces of a conversation follow each other in ``formatted``, so nothing is
    shuffled.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            out = []
            for conv, piece, text, spans in zip(batch["conv_id"], batch["piece"], batch["text"], batch["loss_spans"]):
                if not piece:
                    if now:
                        out.append(now[:2] + [now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]])
                    now = [None if pd.isna(conv) else conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in _TURN.findall(text):
                    now[1] += 1
                    now[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode("utf-8", "replace"))
                for a, b in zip(spans[::2], spans[1::2]):
                    said = unescape(text[a:b])
                    now[3] += len(said)
                    now[4].update(said.encode("utf-8", "replace"))
                now[5] += len(text)
            if out:
                yield pd.DataFrame(out, columns=names)
        if now:
            yield pd.DataFrame([now[:2] + [now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]]], columns=names)

    return formatted.select("conv_id", "piece", "text", "loss_spans").mapInPandas(
        read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
