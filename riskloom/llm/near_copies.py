"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

A document's shingles are hashed once and split over bins; an empty bin borrows from another in a
fixed random order (optimal densification).  Bands of bins put similar documents into buckets.  In a
bucket only star-shaped pairs are compared: every member with a centre.  Centres are the member that
meets most others, which in a group of edited copies is their original, and the smallest id.  Buckets
that still span several components then get about ``STARS`` random centres a round, which leave their
bucket when they have met it, until a round adds no link.  What is left are mostly strangers that share
a long notice.  The similar pairs among them are found exactly: such a pair must share one of its rarest
shingles, so only documents that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import SPACE, hash_words, letter_codes, mixed, runs_of, salted_join, slices, stored, table
from riskloom.operators.accounts import connected

SHINGLE = 5
PERCENT = 75
#: 32 bands of 4 bins: a pair at the threshold shares no bucket once in about 200,000 times.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: Random centres of a bucket in each round.
STARS = 8
EMPTY = np.uint64(2**64 - 1)
#: For each bin, the order in which it asks the others.
PROBES = np.array([np.random.default_rng(b).permutation(BINS) for b in range(BINS)])


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the five-word runs of each text; shorter texts are one run."""
    codes = letter_codes(SPACE, fold_case=True)
    for a, b in slices(texts):
        words, bounds = hash_words(texts[a:b], codes)
        runs = runs_of(words, SHINGLE)
        for i in range(b - a):
            start, end = bounds[i], bounds[i + 1]
            yield np.unique(runs[start:end - SHINGLE + 1] if end - start >= SHINGLE else runs_of(words[start:end], end - start))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest hash per bin of each set, empty bins filled; rows of empty sets stay EMPTY."""
    out = np.full((len(sets), BINS), EMPTY)
    for i, s in enumerate(sets):
        bins = (s >> np.uint64(57)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        out[i, bins[first]] = s[first]
    own = out.copy()
    for k in range(BINS):
        missing = out == EMPTY
        if not missing.any():
            break
        out = np.where(missing, own[:, PROBES[:, k]], out)
    return out


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = list(shingle_sets(batch.text.tolist()))
        bins = signatures(sets).reshape(len(sets), BANDS, ROWS)
        bands = np.zeros((len(sets), BANDS), np.uint64)
        for r in range(ROWS):
            bands = mixed(bands + bins[:, :, r] + np.arange(BANDS, dtype=np.uint64))
        yield pd.DataFrame({"doc_id": batch.doc_id, "n_shingles": [len(s) for s in sets],
                            "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                            "bands": list(bands.view(np.int64))})


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keep = []
        for one, other in zip(shingle_sets(batch.text.tolist()), shingle_sets(batch.centre_text.tolist())):
            small, large = sorted((len(one), len(other)))
            shared = len(np.intersect1d(one, other, assume_unique=True)) if 100 * small >= PERCENT * large else 0
            keep.append(100 * shared >= PERCENT * (small + large - shared))
        yield batch.loc[keep, ["doc", "centre"]]


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id (columns doc, centre) reaches: columns doc, component."""
    return connected(links.toDF("a", "b"), cut=lambda df: stored(df, "groups")).toDF("doc", "component")


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (doc, centre) whose shingle sets are similar enough."""
    centres = texts.select(F.col("doc").alias("centre"), F.col("text").alias("centre_text"))
    centres = centres.join(pairs.select("centre").distinct(), "centre", "left_semi")
    return salted_join(pairs.join(texts, "doc"), centres, ["centre"]).mapInPandas(_linked, "doc long, centre long")


def _pairs(members: DataFrame, centres: DataFrame, apart: str = "doc != other") -> DataFrame:
    """Distinct pairs (doc, centre) of each bucket's members with its centres (band, other, other_n), larger id
    first; sets of too different size cannot be similar."""
    met = salted_join(members, centres, ["band"]).where(apart).where(
        F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * PERCENT)
    return met.select(F.greatest("doc", "other").alias("doc"), F.least("doc", "other").alias("centre")).distinct()


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["doc", "n", "component"]].assign(shingles=[s.view(np.int64) for s in shingle_sets(batch.text.tolist())])


def _rare_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs (doc, centre) of members (doc, n, component) of different components that can be similar.

    Each set is put in one order, rarest shingles first.  The first shingle that two sets share bounds
    what they share at all by what follows it in either, so it stands near the start of both.
    """
    sets = stored(members.join(texts, "doc").mapInPandas(_sets, "doc long, n long, component long, shingles array<long>"), "shingles")
    each = sets.select("doc", "n", "component", F.explode("shingles").alias("shingle"))
    # A shingle of one component links nothing; those come first and only count as places.
    spread = each.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
    shared = salted_join(each, spread.where("low != high").select("shingle", "holders"), ["shingle"])
    ordered = shared.groupBy("doc", "n", "component").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    # How many shingles of the set stand from this one on.
    placed = ordered.select("doc", "n", "component", F.size("shared").alias("size"), F.posexplode("shared").alias("k", "s")).select(
        "doc", "n", "component", F.col("s.shingle").alias("shingle"), (F.col("size") - F.col("k")).alias("rest"))
    # The larger set of a pair can start to share later than the smaller one.
    large = stored(placed.where(F.col("rest") * 100 >= F.col("n") * PERCENT), "rare")
    small = large.where(F.col("rest") * (100 + PERCENT) >= F.col("n") * 2 * PERCENT).select(
        "shingle", F.col("doc").alias("other"), F.col("n").alias("other_n"), F.col("component").alias("at"), F.col("rest").alias("other_rest"))
    met = salted_join(large, small, ["shingle"]).where("component != at AND (n > other_n OR n = other_n AND doc > other)").where(
        F.least("rest", "other_rest") * (100 + PERCENT) >= (F.col("n") + F.col("other_n")) * PERCENT)
    return met.select(F.greatest("doc", "other").alias("doc"), F.least("doc", "other").alias("centre")).distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """Component of near copies of each document.

    Texts are similar when their sets of five-word shingles (words split at ASCII white space, A-Z as
    a-z) share at least 75% of their union.  Returns doc_id, n_shingles, component_id (smallest id
    reachable over such pairs) and kept (it is that id) for every row.  Null and blank texts have no
    shingles and stand alone; shorter texts are one shingle.  Rows that repeat an id are one document.
    """
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(read.mapInPandas(_signed, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    filled = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Copies with equal sets are one class, so a text repeated a million times is compared once.
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    members = classes.select("doc", "n", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(salted_join(members, sizes, ["band"]), "buckets")
    # How many others a document meets over all its buckets tells originals from edited copies.
    reach = buckets.groupBy("doc").agg(F.sum("size").alias("reach"))
    texts = stored(read.withColumnRenamed("doc_id", "doc").join(reach.select("doc"), "doc", "left_semi").dropDuplicates(["doc"]), "texts")
    member = F.struct("doc", "n")
    hubs = buckets.join(reach, "doc").groupBy("band").agg(
        F.array(F.min(member), F.min_by(member, F.struct(-F.col("reach"), F.col("doc")))).alias("hubs"))
    centres = hubs.select("band", F.explode(F.array_distinct("hubs")).alias("hub")).select(
        "band", F.col("hub.doc").alias("other"), F.col("hub.n").alias("other_n"))
    seen = stored(_pairs(buckets, centres), "pairs")
    links = stored(_compare(seen, texts), "links")
    labels, left = stored(components(links), "labels"), buckets.select("doc", "n", "band")
    while True:
        placed = left.join(labels, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        open_ = placed.groupBy("band").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
        placed = stored(salted_join(placed, open_.where("low != high").select("band", "size"), ["band"]), "open")
        if placed.isEmpty():
            break
        # In the same random order everywhere, so that buckets share pairs.
        chosen = F.pmod(F.xxhash64("doc"), F.lit(1 << 32)) * F.col("size") < F.lit(STARS << 32)
        centres = placed.where(chosen).select("band", F.col("doc").alias("other"), F.col("n").alias("other_n"), F.col("component").alias("at"))
        fresh = stored(_pairs(placed, centres, "component != at").join(seen, ["doc", "centre"], "left_anti"), "pairs")
        more = stored(_compare(fresh, texts), "links")
        seen = seen.union(fresh)
        if more.isEmpty():
            strangers = placed.where(~chosen).select("doc", "n", "component").distinct()
            fresh = stored(_rare_pairs(strangers, texts).join(seen, ["doc", "centre"], "left_anti"), "pairs")
            labels = stored(components(links.union(stored(_compare(fresh, texts), "links"))), "labels")
            break
        links = links.union(more)
        labels = stored(components(links), "labels")
        left = placed.where(~chosen).select("doc", "n", "band")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("doc")).join(labels, "doc", "left").select(
        "set_key", F.coalesce("component", "doc").alias("component"))
    out = salted_join(rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")),
                      classes, ["set_key"], how="left")
    out = out.withColumn("component_id", F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents of the folder."""
    return near_copies(table(spark, folder, "documents"))
