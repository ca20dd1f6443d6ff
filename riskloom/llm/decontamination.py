"""Documents that contain benchmark items, found by greedy string tiling.

Runs of shared words are the seeds that bring a document and an item together.  The pair is then tiled:
the longest match of words not yet used is marked, again and again, until none of the least length is
left.  An item counts as leaked when the tiles cover enough of it, so reordered passages are caught.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import hash_words, letter_codes, mixed, runs_of, salted_join, slices, stored, table

#: Least words of a tile, and share of an item's words that tiles must cover.
TILE, COVERAGE = 5, 0.6
#: Bits of the seed filter that every task holds (2 MB, however many items there are).
FILTER_BITS = 1 << 24
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def word_lists(texts: list[str]) -> Iterator[np.ndarray]:
    """Hashes of the words of each text: runs of letters and digits, ASCII case folded."""
    codes = letter_codes(SEPARATORS, fold_case=True)
    for a, b in slices(texts):
        words, bounds = hash_words(texts[a:b], codes)
        yield from (words[bounds[i]:bounds[i + 1]] for i in range(b - a))


def tiled(item: np.ndarray, text: np.ndarray, least: int = TILE) -> int:
    """Words of ``item`` that greedy tiles of at least ``least`` words shared with ``text`` cover.

    Rolling hashes of ``least`` words give the places where both agree; neighbouring places on one
    diagonal make a match.  The longest match (then the first in the item, then in the text) is marked;
    a match that meets marked words returns with its free parts.
    """
    own, runs = defaultdict(list), runs_of(text, least)
    for i, h in enumerate(runs_of(item, least).tolist()):
        own[h].append(i)
    places = [(j - i, i) for j in np.flatnonzero(np.isin(runs, np.fromiter(own, np.uint64, len(own)))).tolist() for i in own[int(runs[j])]]
    queue, places = [], sorted(places)
    for k, (diagonal, i) in enumerate(places):
        if k and places[k - 1] == (diagonal, i - 1):
            queue[-1][0] -= 1
        else:
            queue.append([-least, i, i + diagonal])
    heapify(queue)
    used_item, used_text = np.zeros(len(item), bool), np.zeros(len(text), bool)
    while queue:
        size, i, j = heappop(queue)
        free = ~(used_item[i:i - size] | used_text[j:j - size])
        if free.all():
            used_item[i:i - size] = used_text[j:j - size] = True
            continue
        edges = np.flatnonzero(np.diff(free, prepend=False, append=False))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= least:
                heappush(queue, [start - end, i + start, j + start])
    return int(used_item.sum())


def _filter_places(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return seeds % np.uint64(FILTER_BITS), mixed(seeds) % np.uint64(FILTER_BITS)


def leaked_items(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The benchmark item (item_id, text) that each document covers best.

    Returns doc_id, contaminated, item_id (the smallest of equally covered ones), coverage (share of the
    item's words in tiles) and n_items (items leaked) for every row; item_id is null where no tile is
    shared.  Null texts share nothing, and items of fewer than ``TILE`` words cannot be judged and are
    passed over.  Rows that repeat a doc_id are judged together.
    """
    def seeds_of_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seeds = [np.unique(runs_of(w, TILE)).view(np.int64) for w in word_lists(batch.text.tolist())]
            yield pd.DataFrame({"item": batch["item"], "text": batch.text, "seeds": seeds})

    named = items.select(F.col("item_id").alias("item"), "text").dropna().dropDuplicates()
    known = stored(named.mapInPandas(seeds_of_items, "item long, text string, seeds array<long>"), "items")
    seeds = known.select("item", F.explode("seeds").alias("seed")).distinct()

    def filter_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = np.unique(np.concatenate(_filter_places(batch.seed.to_numpy(np.int64).view(np.uint64)))).astype(np.int64)
            yield pd.DataFrame({"word": places // 32, "bits": 1 << (places % 32)})

    # At most FILTER_BITS / 32 rows reach the driver.
    words = seeds.select("seed").mapInPandas(filter_words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table_ = np.zeros(FILTER_BITS // 32, np.uint32)
        table_[words.word.to_numpy(np.int64)] = words.bits.to_numpy(np.int64)
        bits = np.unpackbits(table_.view(np.uint8), bitorder="little").view(bool)
        for batch in batches:
            hits = []
            for w in word_lists(batch.text.tolist()):
                runs = runs_of(w, TILE)
                one, other = _filter_places(runs)
                hits.append(np.unique(runs[bits[one] & bits[other]]).view(np.int64))
            keep = np.array([len(h) > 0 for h in hits], bool)
            yield batch.assign(seeds=hits)[keep]

    def tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, passages = word_lists(batch.text.tolist()), word_lists(batch.passage.tolist())
            share = [tiled(p, t) / len(p) for t, p in zip(texts, passages)]
            yield pd.DataFrame({"doc_id": batch.doc_id, "item": batch["item"], "share": share})

    read = docs.select("doc_id", "text").dropna()
    met = stored(read.mapInPandas(candidates, "doc_id long, text string, seeds array<long>"), "seeded")
    pairs = salted_join(met.select("doc_id", F.explode("seeds").alias("seed")), seeds, ["seed"]).select("doc_id", "item").distinct()
    pairs = pairs.join(met.select("doc_id", "text").distinct(), "doc_id")
    shares = salted_join(pairs, known.select("item", F.col("text").alias("passage")), ["item"]).mapInPandas(tile, "doc_id long, item long, share double")
    best = shares.groupBy("doc_id").agg(F.max("share").alias("coverage"), F.min_by("item", F.struct(-F.col("share"), F.col("item"))).alias("item_id"),
                                        F.count_distinct(F.when(F.col("share") >= coverage, F.col("item"))).alias("n_items"))
    return docs.select("doc_id").join(best, "doc_id", "left").select(
        "doc_id", (F.coalesce("coverage", F.lit(0.0)) >= coverage).alias("contaminated"), "item_id",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"), F.coalesce("n_items", F.lit(0)).alias("n_items"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items leaked into the folder's documents."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
