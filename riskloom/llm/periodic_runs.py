"""Find stretches of words that repeat with a fixed period, by a dictionary of basic factors.

Basic factors are the stretches of 1, 2, 4, ... words.  Each gets a name made from the names of its halves,
so equal factors have equal names.  For each length, the next occurrence of a factor within twice that length
proposes its distance as a period when the one after it is as far again.  A proposal is extended word by word
as far as its period holds; one stretch may be proposed several times and counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import SPACE, STEP, hash_words, letter_codes, mixed, slices

#: Least words of a run, and how often its period fits into it at least.
LENGTH, TIMES = 6, 4
RUN = "array<struct<start:long,length:long,period:long>>"


def extended(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and length of the longest stretch around ``at`` whose words equal those ``period`` later."""
    end, step = at, 16
    while end + period < len(words):
        stop = min(end + step, len(words) - period)
        differ = words[end:stop] != words[end + period:stop + period]
        if differ.any():
            end += int(differ.argmax())
            break
        end, step = stop, 2 * step
    start, step = at, 16
    while start:
        stop = max(start - step, 0)
        differ = (words[stop:start] != words[stop + period:start + period])[::-1]
        if differ.any():
            start -= int(differ.argmax())
            break
        start, step = stop, 2 * step
    return start, end + period - start


def runs_of_words(words: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each sequence that ``bounds`` delimits, by start, then period."""
    sizes = np.diff(bounds)
    found: list[set] = [set() for _ in sizes]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # The sequence is part of each name, so that sequences never match each other.
    names, at, size = mixed(words + owner.astype(np.uint64) * STEP), np.arange(len(words)), 1
    while len(at):
        place = at[np.argsort(names[at], kind="stable")]
        again = names[place[1:]] == names[place[:-1]]
        gap = np.zeros(len(words), np.int64)
        gap[place[:-1][again]] = np.diff(place)[again]
        near = np.flatnonzero((gap > size // 2) & (gap <= 2 * size))
        near = near[gap[near + gap[near]] == gap[near]]
        # Neighbours with one distance are parts of one stretch.
        near = near[(np.diff(near, prepend=-2) != 1) | (np.diff(gap[near], prepend=0) != 0)]
        for i, period in zip(near.tolist(), gap[near].tolist()):
            who = owner[i]
            start, length = extended(words[bounds[who]:bounds[who + 1]], i - int(bounds[who]), period)
            if length >= max(LENGTH, TIMES * period):
                found[who].add((start, length, period))
        if TIMES * size >= sizes.max():
            break  # no longer period fits often enough
        # A factor occurs again only where both its halves do.
        repeated = np.zeros(len(names), bool)
        repeated[place[1:][again]] = repeated[place[:-1][again]] = True
        at = np.flatnonzero(repeated[:-size] & repeated[size:])
        names = mixed(names[:-size] * STEP + names[size:])
        size *= 2
    return [sorted(f, key=lambda r: (r[0], r[2])) for f in found]


def _collapsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    codes = letter_codes(SPACE, fold_case=False)
    for batch in batches:
        texts, ids = batch.text.tolist(), batch.doc_id
        for a, b in slices(texts):
            runs, kept = runs_of_words(*hash_words(texts[a:b], codes)), []
            for text, found in zip(texts[a:b], runs):
                words = text.encode("utf-8", "replace").split()  # bytes split at ASCII white space only
                if found:
                    keep = np.ones(len(words), bool)
                    for start, length, period in found:
                        keep[start + period:start + length] = False
                    words = [w for w, k in zip(words, keep.tolist()) if k]
                kept.append(b" ".join(words).decode("utf-8", "replace"))
            yield pd.DataFrame({"doc_id": ids[a:b], "collapsed": kept, "runs": [
                [dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]})


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of the words of each text, and the text with one period of each left.

    Words are split at ASCII white space.  A run is a stretch of at least six words with a smallest period that
    fits into it four times or more, as long as the period holds.  Returns doc_id, runs (start, length and
    period in words, by start, then period) and collapsed (words that no run has after its first period, joined
    by one space) for every row.  Null, empty and blank texts have no words and no runs; repeated rows and null
    ids each keep their row; other columns are ignored.
    """
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        _collapsed, f"doc_id long, collapsed string, runs {RUN}")


def run_report(docs: DataFrame) -> DataFrame:
    """Per text the number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Of runs with equal exponents the one that starts first counts, then the one with the smaller period.  The
    exponent is given in thousandths, cut off.  Without a run its four columns are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
