"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier over the words of a text is trained with the non-negative positive-unlabelled
risk: the unlabelled texts stand for clean ones after taking out the share of toxic texts (the class
prior) that hides among them.  Clean labels serve only to estimate that prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import hash_words, letter_codes, slices, table

#: Words are hashed to this many features.
FEATURES = 1 << 20
#: Most texts of each kind that the classifier is fitted on.
SAMPLE = {1: 3000, 0: 9000}
THRESHOLD = 0.3
#: Bytes of a word's beginning.
STEM = 6
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def word_features(texts: list[str]) -> Iterator[np.ndarray]:
    """Distinct features of each text: its words (runs of letters, ASCII case folded), and the
    beginnings shared by at least two of its words, since inflected forms differ at the end."""
    codes = letter_codes(NOT_LETTERS, fold_case=True)
    for a, b in slices(texts):
        words, bounds = hash_words(texts[a:b], codes)
        stems, _ = hash_words(texts[a:b], codes, STEM)
        words = (words % np.uint64(FEATURES)).astype(np.int32)
        stems = (stems % np.uint64(FEATURES)).astype(np.int32)
        for i in range(b - a):
            part = slice(bounds[i], bounds[i + 1])
            once = np.unique(words[part])
            kinds, forms = np.unique(stems[part], return_counts=True)
            yield np.concatenate([once, kinds[forms >= 2] + FEATURES])


def fit_pu(sets: list[np.ndarray], toxic: np.ndarray, prior: float, rounds: int = 800, rate: float = 4.0,
           decay: float = 1e-4, least_z: float = 4.0) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    ``toxic`` marks confirmed examples; all other sets are unlabelled, toxic ones among them at the
    share ``prior``.  Without confirmed examples there are no weights.  Only features whose share of
    texts differs between the two by ``least_z`` standard errors get a weight.  While the clean part of
    the risk is below zero, which means that toxic texts among the unlabelled are being learnt as
    clean, steps go up its slope instead.
    """
    weights = np.zeros(2 * FEATURES)
    prior = min(max(prior, 1e-3), 0.5)
    if not toxic.any():
        return weights, float(np.log(prior / (1 - prior)))
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    word = np.concatenate([*sets, np.zeros(0, np.int32)])
    n_toxic, n_other = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    times = np.bincount(word, minlength=len(weights))
    known = np.flatnonzero(times > 3)
    in_toxic = np.bincount(word[toxic[row]], minlength=len(weights))[known]
    overall = times[known] / (n_toxic + n_other)
    error = np.sqrt(overall * (1 - overall) * (1 / n_toxic + 1 / n_other)) + 1e-9
    known = known[np.abs(in_toxic / n_toxic - (times[known] - in_toxic) / n_other) > least_z * error]
    keep = np.isin(word, known)
    row, word = row[keep], np.searchsorted(known, word[keep])
    positive, other = toxic / n_toxic, ~toxic / n_other
    w, bias = np.zeros(len(known)), np.log(prior / (1 - prior))
    speed_w, speed_bias = np.zeros(len(w)), 0.0
    for _ in range(rounds):
        score = bias + np.bincount(row, w[word], len(sets))
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean = other - prior * positive
        if clean @ -np.log1p(-np.minimum(chance, 1 - 1e-12)) >= 0:
            slope = clean * chance - prior * positive * (1 - chance)
        else:
            slope = -clean * chance
        speed_w = 0.9 * speed_w - rate * (np.bincount(word, slope[row], len(w)) + decay * w)
        speed_bias = 0.9 * speed_bias - rate * slope.sum()
        w, bias = w + speed_w, bias + speed_bias
    weights[known] = w
    return weights, float(bias)


def fit_sample(docs: DataFrame, labels: DataFrame, fold: Column, sample: dict[int, int]) -> tuple[list, np.ndarray, float]:
    """Features and marks of a bounded sample, and the toxic share among labelled rows of the fold."""
    labels = labels.where(fold).select("doc_id", "toxic")
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    order = F.xxhash64("doc_id")
    toxic = labels.where("toxic = 1").select("doc_id").distinct()
    known = toxic.orderBy(order, "doc_id").limit(sample[1])
    # Drawn from all texts, toxic ones included, as the prior describes them.
    rest = docs.where(fold).select("doc_id").orderBy(order, "doc_id").limit(sample[0])
    # At most as many ids as the sample has, whatever the size of the corpus.
    chosen = known.withColumn("toxic", F.lit(True)).unionByName(rest.withColumn("toxic", F.lit(False)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "toxic": batch.toxic, "features": list(word_features(batch.text.tolist()))})

    rows = texts.mapInPandas(features, "doc_id long, toxic boolean, features array<int>").toPandas().sort_values(["toxic", "doc_id"])
    return [np.asarray(f, np.int32) for f in rows.features], rows.toxic.to_numpy(bool), prior or 0.0


def toxic_scores(docs: DataFrame, labels: DataFrame, fold: Column, sample: dict[int, int] = SAMPLE) -> DataFrame:
    """``docs`` with the column score: how likely the whole text is toxic, from 0 to 1.

    The classifier is fitted on the rows for which ``fold`` (a condition on doc_id) holds: at most
    ``sample[1]`` confirmed toxic texts and ``sample[0]`` of all texts, taken as unlabelled.  Only texts are inputs of a score.
    Null and empty texts get the score of a text without telling words; without confirmed examples
    all texts get it.  Repeated rows are scored alike.
    """
    weights, bias = fit_pu(*fit_sample(docs, labels, fold, sample))
    known = np.flatnonzero(weights)
    values = weights[known]

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table_ = np.zeros(2 * FEATURES)
        table_[known] = values
        codes = letter_codes(NOT_LETTERS, fold_case=True)
        for texts in batches:
            texts = texts.fillna("").tolist()
            total = np.full(len(texts), bias)
            for a, b in slices(texts):
                for stem, least in ((0, 1), (STEM, 2)):
                    words, bounds = hash_words(texts[a:b], codes, stem)
                    words = (words % np.uint64(FEATURES)).astype(np.int64) + (FEATURES if stem else 0)
                    hit = np.flatnonzero(table_[words])
                    owner = np.searchsorted(bounds, hit, side="right") - 1
                    pairs, times = np.unique(owner * (2 * FEATURES) + words[hit], return_counts=True)
                    pairs = pairs[times >= least]
                    total[a:b] += np.bincount(pairs // (2 * FEATURES), table_[pairs % (2 * FEATURES)], b - a)
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.withColumn("score", score("text"))


def fitting_fold() -> Column:
    """Three quarters of all ids; the rest stays unseen, to measure the classifier on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 != 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document; held_out rows took no part in the fit."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxic_scores(docs, table(spark, folder, "labels"), fitting_fold())
    return scored.select("doc_id", (~F.coalesce(fitting_fold(), F.lit(True))).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
