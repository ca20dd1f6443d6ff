"""Remove passages that an earlier document already has, by level-wise doubling.

A repeated window of 50 words has repeated halves.  So runs of 25 words are compared first, at the
places that their content chooses; only where one recurs is it extended to twice its length and the
windows of 50 words compared.  All else has dropped out by then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.anchors import STRETCH, compared, covered, ranges, stretches
from riskloom.llm.common import SPACE, hash_words, letter_codes, runs_of, slices, stored, table

WINDOW = 50


def _half_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    codes = letter_codes(SPACE, fold_case=False)
    for batch in batches:
        texts, ids = batch.text.tolist(), batch.doc_id.to_numpy()
        for a, b in slices(texts):
            words, bounds = hash_words(texts[a:b], codes)
            found = stretches(words, words, bounds, WINDOW // 2, WINDOW)
            yield pd.DataFrame({"doc_id": ids[a + found.pop("owner")], **found})


def _full_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    codes = letter_codes(SPACE, fold_case=False)
    for batch in batches:
        for doc_id, text, wanted in zip(batch.doc_id, batch.text, batch.wanted):
            windows = runs_of(hash_words([text], codes)[0], WINDOW).view(np.int64)
            n = np.array([w["n"] for w in wanted])
            first = np.repeat([w["first"] for w in wanted], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield pd.DataFrame({"doc_id": doc_id, "seed": np.repeat([w["seed"] for w in wanted], n), "full": windows[first], "first": first})


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, found in zip(batch.doc_id, batch.text, batch.ranges):
            words = text.encode("utf-8", "replace").split()  # bytes split at ASCII white space only
            n = len(words)
            if found is not None:
                gone = covered(found, n, WINDOW)
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            out.append((doc_id, n, n - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
        yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_sha256"])


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """Remove every word inside a 50-word window that also starts in a document with a smaller doc_id.

    Words are split at ASCII white space and compared as they are; windows are judged on the input.
    Returns doc_id, n_words, n_removed and kept_sha256 (hash of the kept words joined by one space) for
    every row.  Null texts have no words; texts of fewer than 50 words stay whole.  Ids must be distinct
    (rows that repeat one lose what any of them shares with a smaller id); rows without one are left out.
    """
    # The same filter and columns on every use let Spark shuffle the texts once.
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    halves = compared(stored(texts.mapInPandas(_half_windows, STRETCH), "stretches"))
    # A whole stretch recurs in an earlier document.
    gone = halves.where("doc_id > low").select("doc_id", "first", "n")
    # Of each context the earliest stands for all; where a seed has several, single windows decide.
    wanted = halves.where("doc_id = low AND contexts > 1").groupBy("doc_id").agg(F.collect_list(F.struct("seed", "first", "n")).alias("wanted"))
    full = texts.join(wanted, "doc_id").mapInPandas(_full_windows, "doc_id long, seed long, full long, first int")
    earliest = full.groupBy("seed", "full").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    single = full.join(earliest, ["seed", "full"]).where("doc_id > low").select("doc_id", "first", F.lit(1).alias("n"))
    return texts.join(ranges(gone.union(single)), "doc_id", "left").mapInPandas(
        _without, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages shared between documents of the folder."""
    return without_shared_passages(table(spark, folder, "documents"))
