"""Remove byte strings of 400 bytes or more that occur twice, by a Burrows-Wheeler transform.

Windows are first grouped by a seed that their content chooses.  Where all that surrounds the seed
is equal too, the windows repeat as a whole.  The rest, mostly text around edits, is indexed in bounded
bins: intervals of the transform are extended backwards, breadth first, which gives the common prefixes
of neighbouring suffixes in increasing order; the search ends at the least length, and what has no
prefix length by then is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.anchors import STRETCH, compared, covered, ranges, stretches
from riskloom.llm.common import letter_codes, runs_of, slices, stored, table

WINDOW, SEED = 400, 240
#: Mean pieces in a bin, and contexts of one seed beyond which its windows are compared by hash,
#: spread over all tasks, since one bin must hold a whole seed.
PIECES, CROWD = 4000, 20_000
PIECE = "doc_id long, seed long, first int, n int, place int, data binary"


def _bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode("utf-8", "replace") for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def _seeded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    codes = letter_codes(b"", fold_case=False)
    for batch in batches:
        texts, ids = batch.text.tolist(), batch.doc_id.to_numpy()
        for a, b in slices(texts, 1 << 19):
            data, bounds = _bytes(texts[a:b])
            found = stretches(codes[data], data, bounds, SEED, WINDOW)
            yield pd.DataFrame({"doc_id": ids[a + found.pop("owner")], **found})


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around the seed of each wanted stretch; the seed itself is equal within a group."""
    for batch in batches:
        out = []
        for doc_id, text, wanted in zip(batch.doc_id, batch.text, batch.wanted):
            data = text.encode("utf-8", "replace")
            for w in wanted:
                start, at, end = w["first"], w["first"] + w["place"], w["first"] + w["n"] - 1 + WINDOW
                out.append((doc_id, w["seed"], start, w["n"], w["place"], data[start:at] + data[at + SEED:end]))
        yield pd.DataFrame(out, columns=["doc_id", "seed", "first", "n", "place", "data"])


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``depth`` symbols at least, by prefix doubling."""
    n, size = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    while True:
        step = np.zeros(n, np.int64)
        step[:n - size] = rank[size:]
        key = rank * (n + 2) + step
        order = np.argsort(key, kind="stable")
        fresh = np.append(1, np.diff(key[order]) != 0)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh)
        size *= 2
        if size >= depth or fresh.all():
            return order


def repeated_starts(symbols: np.ndarray, least: int) -> np.ndarray:
    """Which suffixes share their first ``least`` symbols with another one.

    ``symbols`` must end in one that occurs nowhere else.
    """
    n = len(symbols)
    order = suffix_array(symbols, least)
    before = symbols[order - 1]
    # Last-to-first mapping, and for each row of the transform the next one with the same symbol.
    by_symbol = np.argsort(before, kind="stable")
    moved = np.empty(n, np.int64)
    moved[by_symbol] = np.arange(n)
    following = np.full(n, n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    previous = np.full(n, -1)
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    # shorter[k]: rows k - 1 and k share fewer than ``least`` symbols.
    shorter = np.zeros(n + 1, bool)
    shorter[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for length in range(least):
        if not len(low):
            break
        size = high - low
        at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        low_of, high_of = np.repeat(low, size), np.repeat(high, size)
        first, last = previous[at] < low_of, following[at] >= high_of
        # Extended intervals, one for each symbol before the interval; starts and ends pair up in mapped order.
        starts, ends = np.sort(moved[at[first]]), np.sort(moved[at[last]]) + 1
        new = ~shorter[ends] | ((length == 0) & (ends == n))
        shorter[ends] = True
        low, high = starts[new], ends[new]
    out = np.zeros(n, bool)
    out[order] = ~shorter[:-1] | ~shorter[1:]
    return out


def _repeats(bin_: pd.DataFrame) -> pd.DataFrame:
    """Ranges of window starts of the pieces of a bin whose window occurs in it again."""
    seed = np.unique(bin_.seed, return_inverse=True)[1] + 257
    # A symbol of its own ends each piece, so that no match runs on into the next one.
    ends = np.arange(len(seed)) + seed.max() + 1
    parts, starts, at = [], [], 0
    for data, place, number, end in zip(bin_.data, bin_.place, seed, ends):
        piece = np.frombuffer(data, np.uint8).astype(np.int64) + 1
        parts += [piece[:place], [number], piece[place:], [end]]
        starts.append(at)
        at += len(piece) + 2
    found = repeated_starts(np.concatenate([*parts, [0]]).astype(np.int64), WINDOW - SEED + 1)
    out = []
    for doc_id, first, n, start in zip(bin_.doc_id, bin_["first"], bin_.n, starts):
        edges = np.flatnonzero(np.diff(found[start:start + n], prepend=False, append=False))
        out += [(doc_id, first + a, b - a) for a, b in zip(edges[::2], edges[1::2])]
    return pd.DataFrame(out, columns=["doc_id", "first", "n"])


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    codes = letter_codes(b"", fold_case=False)
    for batch in batches:
        for doc_id, seed, first, n, place, data in batch.itertuples(index=False):
            piece = codes[np.frombuffer(data, np.uint8)]
            piece = np.concatenate([piece[:place], [np.uint64(0)], piece[place:]])
            yield pd.DataFrame({"doc_id": doc_id, "seed": seed, "full": runs_of(piece, WINDOW - SEED + 1).view(np.int64), "first": first + np.arange(n)})


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, found in zip(batch.doc_id, batch.text, batch.ranges):
            data, spans, n = text.encode("utf-8", "replace"), 0, 0
            if found is not None:
                gone = covered(found, len(data), WINDOW)
                spans, n = int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), int(gone.sum())
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            else:
                kept = data
            out.append((doc_id, len(data), n, spans, hashlib.sha256(kept).hexdigest()))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeated_bytes(docs: DataFrame, pieces: int = PIECES, crowd: int = CROWD) -> DataFrame:
    """Remove every byte inside a 400-byte string that also starts anywhere else, in the same text or another.

    Texts are UTF-8; strings never cross texts and are judged on the input.  Returns doc_id, n_bytes,
    n_removed, n_spans (removed runs) and kept_sha256 for every row.  Null texts are empty; texts under
    400 bytes stay whole.  Ids must be distinct; rows without one are left out.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = compared(stored(texts.mapInPandas(_seeded, STRETCH), "stretches"))
    gone = rows.where("copies > 1").select("doc_id", "first", "n")
    # One stretch stands for each context; those of copied ones serve as partners of the others.
    open_ = stored(rows.where("doc_id = low AND contexts > 1").groupBy("seed", "context").agg(
        F.min(F.struct("doc_id", "first", "n", "place")).alias("at"), F.first("contexts").alias("contexts")), "open")
    wanted = open_.groupBy("at.doc_id").agg(F.collect_list(F.struct(
        "seed", "at.first", "at.n", "at.place", "contexts")).alias("wanted"))
    small = texts.join(wanted.withColumn("wanted", F.filter("wanted", lambda w: w["contexts"] <= crowd)), "doc_id").mapInPandas(_pieces, PIECE)
    bins = max(1, open_.count() // pieces)
    found = small.groupBy(F.pmod(F.xxhash64("seed"), F.lit(bins)).alias("bin")).applyInPandas(_repeats, "doc_id long, first int, n int")
    large = texts.join(wanted.withColumn("wanted", F.filter("wanted", lambda w: w["contexts"] > crowd)).where(F.size("wanted") > 0), "doc_id")
    large = large.mapInPandas(_pieces, PIECE).mapInPandas(_hashed, "doc_id long, seed long, full long, first int")
    twice = large.groupBy("seed", "full").count().where("count > 1").drop("count")
    crowded = large.join(twice, ["seed", "full"]).select("doc_id", "first", F.lit(1).alias("n"))
    return texts.join(ranges(gone.union(found).union(crowded)), "doc_id", "left").mapInPandas(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Byte strings repeated among the folder's documents."""
    return without_repeated_bytes(table(spark, folder, "documents"))
