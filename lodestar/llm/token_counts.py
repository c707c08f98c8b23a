"""Count tokens without encoding every word again.

A byte-level BPE splits a text into pre-tokens and encodes each by itself, so a
text's token count is the sum over its pre-tokens. A first pass over the corpus
finds frequent pre-tokens: each task hands on only its most frequent ones, so no
pre-token of the corpus is shuffled. Their lengths go to every executor as one
compact table. The second pass looks pre-tokens up there, then in a cache that a
Python worker keeps, and encodes only what neither knows.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a byte-level BPE of this kind splits texts.
SPLIT = re.compile(r" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Texts with other characters are encoded whole: controls that count as white
#: space in only some libraries, fractions and raised digits, and scripts to which
#: Unicode still adds.
UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7E\u00A0-\u00B1\u00B4-\u00B8\u00BA\u00BB\u00BF-\u052F\u2010-\u2027\u2030-\u205E\u20AC\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FCC\uAC00-\uD7A3]")


class Lengths(dict):
    """Pre-token to number of tokens; encodes what it doesn't have yet."""

    def __init__(self, encode, frequent: dict[str, int], most: int):
        super().__init__(frequent)
        self.encode, self.frequent, self.most = encode, frequent, most

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most:
            self.clear()
            self.update(self.frequent)
        n = self[piece] = self.encode(piece)
        return n


#: What a Python worker keeps from task to task: the encoder and its cache.
_WORKER: dict = {}


def _encoder(kind: str, model):
    """The library's own count for a whole text, without added special tokens."""
    if kind == "model":
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda text: len(pieces.encode(text))
    from tokenizers import Tokenizer
    tokens = Tokenizer.from_str(model)
    tokens.no_padding()
    tokens.no_truncation()
    return lambda text: len(tokens.encode(text, add_special_tokens=False))


def _special(kind: str, model) -> list[str] | None:
    """Strings that the tokenizer cuts out before splitting; None if it doesn't
    split texts by SPLIT at all, so that they must be encoded whole."""
    if kind == "model":
        return None
    spec = json.loads(model)
    split = spec["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    return [t["content"] for t in spec["added_tokens"]] if plain and not spec["normalizer"] and spec["model"]["type"] == "BPE" else None


def load_model(path: str):
    """Kind and content of a tokenizer file (.json or .model), read on the driver."""
    kind = path.rpartition(".")[2]
    with open(path, "rb") as f:
        raw = f.read()
    return kind, raw if kind == "model" else raw.decode()


def frequent_pieces(texts: DataFrame, per_task: int = 5_000, most: int = 50_000, held: int = 1_000_000) -> list[str]:
    """The corpus's frequent pre-tokens, from the ``per_task`` first of each task.

    They only make counting faster, so a task may drop rare ones when it holds
    over ``held``. ``texts`` has one column.
    """
    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(SPLIT.findall(text.as_py() or ""))
                if len(seen) > held:
                    seen = Counter(dict(seen.most_common(held // 2)))
        best = seen.most_common(per_task)
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in best], pa.string()), pa.array([n for _, n in best], pa.int64())],
                                         names=["piece", "n"])

    counts = texts.mapInArrow(top, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [r["piece"] for r in counts.orderBy(F.desc("n"), "piece").limit(most).collect()]


def count_tokens(docs: DataFrame, tokenizer: str, max_cached: int = 500_000) -> DataFrame:
    """``docs`` with n_bytes (UTF-8) and n_tokens of every whole text.

    ``tokenizer`` is a path that the driver can read. NULL texts count as empty.
    Existing columns of these names are replaced; repeated rows stay.
    """
    docs = docs.drop("n_bytes", "n_tokens")
    spark = docs.sparkSession
    kind, model = load_model(tokenizer)
    special = _special(kind, model)
    frequent = {}
    if special is not None:
        encode = _encoder(kind, model)
        frequent = {p: encode(p) for p in frequent_pieces(docs.select("text")) if not any(s in p for s in special)}
    # Both are small: a vocabulary file, and at most 50,000 short strings.
    shared, of = spark.sparkContext.broadcast((kind, model, special, frequent)), uuid.uuid4().hex

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if _WORKER.get("of") != of:
            kind, model, special, frequent = shared.value
            whole = _encoder(kind, model)
            _WORKER.update(of=of, whole=whole, special=special, lengths=Lengths(whole, frequent, max_cached))
        whole, special, lengths = _WORKER["whole"], _WORKER["special"], _WORKER["lengths"]

        def count(text: str | None) -> int:
            if not text:
                return 0
            if special is None or UNUSUAL.search(text) or any(s in text for s in special):
                return whole(text)
            return sum(map(lengths.__getitem__, SPLIT.findall(text)))

        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return docs.withColumns({"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "n_tokens": tokens("text")})
