"""Helpers shared by the corpus operators: stored tables, salted joins and vectorised word hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import work_dir

SPACE = b" \t\n\x0b\x0c\r"
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
STEP = np.uint64(0x9E3779B97F4A7C15)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then restart from the files, so a lost executor costs only its own tasks.
    """
    path = work_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salted_join(rows: DataFrame, facts: DataFrame, on: list[str], salts: int = 8, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``facts`` (one row a key), with each key dealt over ``salts`` tasks.

    ``facts`` is repeated once per salt, so a key that holds a third of ``rows`` is read by
    several tasks instead of one.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    copies = facts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [*on, "_salt"], how).drop("_salt")


def slices(texts: Sequence[str], limit: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``limit`` characters each, so that arrays stay small."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > limit:
            yield start, i
            start, total = i, 0
        total += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * MIX[0]
    h = (h ^ (h >> np.uint64(27))) * MIX[1]
    return h ^ (h >> np.uint64(31))


def letter_codes(separators: bytes, fold_case: bool) -> np.ndarray:
    """A random-looking code for each byte; separators are 0 and A-Z may equal a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * STEP) | np.uint64(1)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(separators)] = 0
    return codes


def hash_words(texts: Sequence[str], codes: np.ndarray, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts``, in order, and where each text's words begin (one more entry than texts).

    With ``stem``, only the first ``stem`` bytes of a word count.
    """
    raw = [t.encode("utf-8", "replace") for t in texts]
    value = codes[np.frombuffer(b" ".join(raw) + b" ", np.uint8)]
    edges = np.flatnonzero(np.diff(value != 0, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    begins = np.cumsum([0, *(len(r) + 1 for r in raw)])
    bounds = np.searchsorted(starts, begins)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    first = np.cumsum(sizes) - sizes
    within = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    powers = np.full(int(sizes.max()), STEP, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    if stem:
        powers[stem:] = 0
        sizes = np.minimum(sizes, stem)
    return mixed(np.add.reduceat(value[value != 0] * powers[within], first) + sizes.astype(np.uint64)), bounds


def runs_of(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive elements, built from runs of half that length."""
    if not 0 < n <= len(h):
        return np.zeros(0, np.uint64)
    out, size, power = None, 0, int(STEP)
    piece, length = h, 1
    while n:
        if n & 1:
            if out is None:
                out = piece
            else:
                keep = len(h) - size - length + 1
                out = out[:keep] * np.uint64(power) + piece[size:size + keep]
            size += length
        n >>= 1
        if n:
            keep = len(piece) - length
            piece = piece[:keep] * np.uint64(power) + piece[length:]
            power = power * power % (1 << 64)
            length *= 2
    return mixed(out)
