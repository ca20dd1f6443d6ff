"""Content-chosen anchors: group the windows of a sequence so that equal windows meet.

Every window of ``window`` consecutive elements belongs to the run of ``seed`` elements with the
smallest hash inside it.  Equal windows choose equal seeds at equal places, wherever they stand,
so comparing only windows that share a seed misses none.  Neighbouring windows mostly choose the
same seed; such a stretch is one row, which keeps the table small (about one row for every
``(window - seed) / 2`` elements).
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import runs_of, salted_join, stored

PLACE_BITS = np.uint64(24)
PLACE = np.uint64((1 << 24) - 1)


def stretches(elements: np.ndarray, raw: np.ndarray, bounds: np.ndarray, seed: int, window: int) -> dict:
    """Stretches of window starts that share a seed, for the sequences that ``bounds`` delimits.

    ``elements`` are 64-bit codes, ``raw`` the array whose bytes decide equality.  Returns arrays:
    owner (sequence number), seed (hash), context (hash of all elements that the stretch's windows
    cover, and of the seed's place among them), first (start within the sequence), n (starts) and place
    (of the seed, counted from first).
    """
    none = {k: np.zeros(0, t) for k, t in (("owner", np.int64), ("seed", np.int64), ("context", np.int64),
                                           ("first", np.int32), ("n", np.int32), ("place", np.int32))}
    out = []
    # The place of a seed takes 24 bits, so long inputs are cut into overlapping blocks of sequences.
    grams = runs_of(elements, seed)
    if len(elements) < window:
        return none
    block = (1 << 24) - window
    for low in range(0, len(elements) - window + 1, block):
        part = grams[low:low + block + window - seed]
        key = (part & ~PLACE) | np.arange(len(part), dtype=np.uint64)
        span, width = window - seed + 1, 1
        while width < span:
            step = min(width, span - width)
            key = np.minimum(key[:-step], key[step:])
            width += step
        place = (key & PLACE).astype(np.int64) + low
        start = np.arange(low, low + len(place))
        owner = np.searchsorted(bounds, start, side="right") - 1
        valid = start + window <= bounds[np.minimum(owner + 1, len(bounds) - 1)]
        change = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(owner, prepend=-1) | np.diff(valid, prepend=False))
        ends = np.append(change[1:], len(place))
        keep = valid[change]
        change, ends = change[keep], ends[keep]
        first, last, at = start[change], start[change] + (ends - change) - 1, place[change]
        view = memoryview(np.ascontiguousarray(raw)).cast("B")
        size = raw.itemsize
        context = np.fromiter((xxhash.xxh3_64_intdigest(view[a * size:(b + window) * size], p - a)
                               for a, b, p in zip(first.tolist(), last.tolist(), at.tolist())), np.uint64, len(first))
        who = owner[change]
        out.append((who, grams[at].view(np.int64), context.view(np.int64),
                    (first - bounds[who]).astype(np.int32), (last - first + 1).astype(np.int32), (at - first).astype(np.int32)))
    if not out:
        return none
    return {k: np.concatenate(v) for k, v in zip(none, zip(*out))}


STRETCH = "doc_id long, seed long, context long, first int, n int, place int"


def compared(stretch_rows: DataFrame) -> DataFrame:
    """Stretches that may repeat, with low (smallest doc_id of the context), copies (rows of the context)
    and contexts (distinct contexts of the seed); those alone under their seed are left out.

    Seeds are counted first, from one small row per task and seed, so that what occurs once, most of
    any text, is joined no further.  The joins deal a key that a large share of all texts has over
    several tasks.
    """
    seeds = stretch_rows.groupBy("seed").count().where("count > 1").select("seed")
    rows = stored(salted_join(stretch_rows, seeds, ["seed"]), "repeated")
    contexts = rows.groupBy("seed", "context").agg(F.min("doc_id").alias("low"), F.count("*").alias("copies"))
    contexts = contexts.join(contexts.groupBy("seed").agg(F.count("*").alias("contexts")), "seed")
    return stored(salted_join(rows, contexts, ["seed", "context"]), "contexts")


def ranges(rows: DataFrame) -> DataFrame:
    """All ranges (first, n) of each doc_id in one array, as long as the text at most."""
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("ranges"))


def covered(found: list, size: int, window: int) -> np.ndarray:
    """Which of ``size`` elements lie in a window that starts in one of the ranges."""
    change = np.zeros(size + 1, np.int64)
    for r in found if found is not None else ():
        change[r["first"]] += 1
        change[r["first"] + r["n"] - 1 + window] -= 1
    return np.cumsum(change[:-1]) > 0
