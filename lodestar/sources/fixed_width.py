"""Fixed-width text records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BITS = 63


def infer_spans(lines: DataFrame) -> list[tuple[int, int]]:
    """Column spans ``(start, width)`` (1-based) from the layout of the text.

    A position is occupied when any line has a non-blank character there;
    each field starts where an occupied run begins and reaches to the next
    field. The occupancy of every line is OR-ed in one distributed aggregate
    of bit masks, so the whole file is considered, not a sample.
    """
    value = F.col("value")
    max_width = lines.agg(F.max(F.length(value))).first()[0] or 0
    words = max(1, (max_width + WORD_BITS - 1) // WORD_BITS)

    def mask(word: int):
        positions = F.sequence(F.lit(word * WORD_BITS + 1), F.lit((word + 1) * WORD_BITS))
        return F.aggregate(positions, F.lit(0).cast("long"), lambda acc, i: acc.bitwiseOR(
            F.when((i <= F.length(value)) & (F.substr(value, i, F.lit(1)) != " "),
                   F.call_function("shiftleft", F.lit(1).cast("long"), ((i - 1) % WORD_BITS).cast("int"))).otherwise(F.lit(0).cast("long"))))

    row = lines.agg(*[F.bit_or(mask(w)).alias(f"m{w}") for w in range(words)],
                    F.max(F.length(value)).alias("width")).first()
    occupied = [bool((row[f"m{p // WORD_BITS}"] or 0) >> (p % WORD_BITS) & 1) for p in range(max_width)]
    starts = [p + 1 for p in range(max_width) if occupied[p] and (p == 0 or not occupied[p - 1])]
    ends = starts[1:] + [max(row["width"] or 0, starts[-1] if starts else 0) + 1]
    return [(s, e - s) for s, e in zip(starts, ends)]


def read_fixed_width(spark: SparkSession, path: str, schema: str | None = None,
                     names: Sequence[str] | None = None, spans: Sequence[tuple[int, int]] | None = None,
                     types: Sequence[str] | None = None) -> DataFrame:
    """Read fixed-width lines into typed columns.

    Values are trimmed of blanks; an all-blank field is NULL; text that does
    not fit the type becomes NULL. Spans are inferred when not given.
    """
    if schema is not None:
        parsed = [f.strip().split() for f in schema.split(",")]
        names = [p[0] for p in parsed]
        types = [p[1] for p in parsed]
    names = list(names or [])
    types = list(types or ["string"] * len(names))
    lines = spark.read.text(path)
    if spans is None:
        spans = infer_spans(lines)
    if len(spans) != len(names):
        raise ValueError(f"found {len(spans)} columns in the layout but {len(names)} names")
    cols = []
    for (start, width), name, typ in zip(spans, names, types):
        text = F.trim(F.substring("value", start, width))
        text = F.when(text != "", text)
        cols.append((text if typ == "string" else text.try_cast(typ)).alias(name))
    return lines.select(*cols)
