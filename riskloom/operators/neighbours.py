"""Exact k-nearest-neighbour search without comparing all pairs.

Every point gets t = its distance to a landmark (the smallest id); by the
triangle inequality |t_a - t_b| <= d(a, b) for any metric. Points are ranked
by t and cut into bands; each point meets the points of the adjacent bands,
which bounds its k-th neighbour distance by R_a. Only pairs whose t differ by
at most R_a can beat that bound: t is cut into cells, each point visits the
cells its interval covers, and the k best of those candidates are exact.
Which pairs may be neighbours (not itself; or only points from other folds)
is a predicate, so one search serves leave-one-out and all folds of a
cross-validation at once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import running_totals


def euclidean(a: str, b: str, col: str = "x") -> Column:
    sq = F.aggregate(F.zip_with(F.col(a + col), F.col(b + col), lambda x, y: (x - y) * (x - y)),
                     F.lit(0.0), lambda acc, v: acc + v)
    return F.sqrt(sq)


def manhattan(a: str, b: str, col: str = "x") -> Column:
    return F.aggregate(F.zip_with(F.col(a + col), F.col(b + col), lambda x, y: F.abs(x - y)),
                       F.lit(0.0), lambda acc, v: acc + v)


def prefixed(df: DataFrame, p: str) -> DataFrame:
    return df.select(*[F.col(c).alias(p + c) for c in df.columns])


def nearest(points: DataFrame, k: int, dist: Callable[[str, str], Column],
            valid: Callable[[str, str], Column], id_col: str, carry: list[str], band: int = 16) -> DataFrame:
    """(id_col, nn) where nn holds the k nearest valid partners of each point as
    structs (d, nb, carry...), ordered by distance then partner id."""
    # The landmark is one row, joined to every point through a constant key.
    lm = prefixed(points.orderBy(id_col).limit(1), "l_").withColumn("_k", F.lit(1))
    lmd = points.withColumn("_k", F.lit(1)).join(F.broadcast(lm), "_k")
    with_t = lmd.withColumn("_t", dist("", "l_")).select(*points.columns, "_t")
    ranked = running_totals(with_t.withColumn("_g", F.lit(0)), ["_g"], [F.col("_t").asc(), F.col(id_col).asc()],
                            rank_col="_r").drop("_g").withColumn("_band", F.floor((F.col("_r") - 1) / band))
    ranked = ranked.persist()
    a = prefixed(ranked, "a_")
    b = prefixed(ranked, "b_").withColumn("_nb", F.explode(F.array(
        F.col("b__band") - 1, F.col("b__band"), F.col("b__band") + 1)))
    first = a.join(b, (F.col("a__band") == F.col("_nb")) & valid("a_", "b_")).withColumn("d", dist("a_", "b_"))
    bound = first.groupBy(F.col(f"a_{id_col}").alias(id_col)).agg(
        F.sort_array(F.collect_list("d")).alias("_ds")).select(
        id_col, F.when(F.size("_ds") >= k, F.get("_ds", k - 1)).alias("_bound"))
    pts = ranked.join(bound, id_col, "left")
    s = pts.agg(F.max("_t").alias("hi"), F.min("_t").alias("lo"),
                F.percentile_approx("_bound", 0.5).alias("med")).first()
    everything = (s["hi"] or 0.0) - (s["lo"] or 0.0) + 1.0
    cell = max(s["med"] or 0.0, everything / 10_000, 1e-9)
    pts = pts.withColumn("_bound", F.coalesce("_bound", F.lit(everything)))
    qa = prefixed(pts, "a_").withColumn("_cell", F.explode(F.sequence(
        F.floor((F.col("a__t") - F.col("a__bound")) / cell).cast("long"),
        F.floor((F.col("a__t") + F.col("a__bound")) / cell).cast("long"))))
    qb = prefixed(pts.drop("_bound"), "b_").withColumn("_cell", F.floor(F.col("b__t") / cell).cast("long"))
    cand = qa.join(qb, "_cell").filter(valid("a_", "b_") & (F.abs(F.col("a__t") - F.col("b__t")) <= F.col("a__bound")))
    cand = cand.withColumn("d", dist("a_", "b_"))
    item = F.struct(F.col("d"), F.col(f"b_{id_col}").alias("nb"), *[F.col("b_" + c).alias(c) for c in carry])
    out = cand.groupBy(F.col(f"a_{id_col}").alias(id_col)).agg(
        F.slice(F.sort_array(F.collect_list(item)), 1, k).alias("nn"))
    ranked.unpersist()
    return out


#: Points that are compared as one block.
BLOCK = 256


def gaps(a: Sequence[np.ndarray], b: Sequence[np.ndarray]) -> np.ndarray:
    """Least squared distance from each box of ``a`` to each of ``b``; a point is a box without extent.

    Boxes have the least and greatest numbers, the first and last places of the categories and their least weights.
    No rounding makes a box further away than a point in it.
    """
    (low, high, first, last, weight), (b_low, b_high, b_first, b_last, b_weight) = a, b
    total = np.zeros((len(low), len(b_low)))
    for i in range(low.shape[1]):
        away = np.maximum(np.maximum(b_low[:, i] - high[:, i, None], low[:, i, None] - b_high[:, i]), 0)
        total += away * away
    for i in range(first.shape[1]):
        apart = (b_first[:, i] > last[:, i, None]) | (first[:, i, None] > b_last[:, i])
        total += apart * (weight[:, i, None] + b_weight[:, i])
    return total


def nearest_mixed(points: DataFrame, k: int, id_col: str, carry: str, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """(id_col, nn) where nn holds the k nearest other points of each point as structs (d, nb, carry), ordered by
    squared distance then partner id.

    Points differ in numbers and in categories: column ``c`` has the place of a value and ``c``_weight what it adds to the
    squared distance from points with another value.  Sorted points are cut into blocks.  A point meets its own and the
    adjacent blocks, then the closest other one, and at last every block that can still hold a nearer point than the
    k-th found so far, so the result is exact.  Only the outlines of blocks, one row each, are known to all tasks.
    """
    numbers, places, weights = list(numbers), list(categories), [f"{c}_weight" for c in categories]
    ranked = running_totals(points.withColumn("_g", F.lit(0)), ["_g"], [F.col(c).asc() for c in (*places, *numbers, id_col)], rank_col="_rank")
    held = ranked.select(id_col, carry, "_rank", *numbers, *places, *weights, F.floor((F.col("_rank") - 1) / BLOCK).alias("_block")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    outline = held.groupBy("_block").agg(*[f(c).alias(f"{f.__name__}_{c}") for f, cols in ((F.min, numbers + places + weights), (F.max, numbers + places))
                                           for c in cols]).orderBy("_block").toPandas()
    boxes = [outline[[f"{f}_{c}" for c in cols]].to_numpy(float) for f, cols in
             (("min", numbers), ("max", numbers), ("min", places), ("max", places), ("min", weights))]

    def sides(rows: pd.DataFrame):
        x, place, weight = (rows[c].to_numpy(float) for c in (numbers, places, weights))
        return x, x, place, place, weight

    def visits(step: int):
        def choose(rows: pd.DataFrame) -> pd.DataFrame:
            own, bound = rows["_block"].iloc[0], rows["_bound"].to_numpy()[:, None]
            others = np.arange(len(outline))
            near = np.abs(others - own) <= 1
            if step == 0:
                open_, others = np.ones((len(rows), near.sum()), bool), others[near]
            else:
                others = others[~near & (gaps([b[[own]] for b in boxes], boxes)[0] <= bound.max())]
                gap = gaps(sides(rows), [b[others] for b in boxes])
                open_ = gap <= bound
                if len(others):
                    closest = np.arange(len(others)) == gap.argmin(axis=1)[:, None]
                    open_ &= closest if step == 1 else ~closest
            at, to = np.nonzero(open_)
            return rows.iloc[at].assign(_to=others[to])
        return choose

    def compare(here: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        for start in range(0, len(here), BLOCK):
            rows = here.iloc[start:start + BLOCK]
            d = gaps(sides(rows), sides(there))
            d[rows["_rank"].to_numpy()[:, None] == there["_rank"].to_numpy()] = np.inf
            last = min(k, len(there)) - 1
            kth = np.partition(d, last, axis=1)[:, last]
            at, to = np.nonzero((d <= np.minimum(kth, rows["_bound"].to_numpy())[:, None]) & (d < np.inf))
            found.append(pd.DataFrame({id_col: rows[id_col].to_numpy()[at], "d": d[at, to], "nb": there[id_col].to_numpy()[to],
                                       carry: there[carry].to_numpy()[to]}))
        return pd.concat(found)

    types = dict(held.dtypes)
    found_schema = f"`{id_col}` {types[id_col]}, d double, nb {types[id_col]}, `{carry}` {types[carry]}"
    found = None
    for step in range(3):
        if found is None:
            rows = held.withColumn("_bound", F.lit(float("inf")))
        else:
            bound = found.groupBy(id_col).agg(F.get(F.sort_array(F.collect_list("d")), k - 1).alias("_bound"))
            rows = held.join(bound, id_col, "left").withColumn("_bound", F.coalesce("_bound", F.lit(float("inf"))))
        schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes) + ", _to long"
        # Visitors of a block are shared out by where they come from, so a block that many points visit is several groups.
        going = rows.groupBy("_block").applyInPandas(visits(step), schema) \
            .withColumn("_part", F.floor(F.col("_block") / BLOCK)).persist(StorageLevel.MEMORY_AND_DISK)
        homes = going.select(F.col("_to").alias("_home"), F.col("_part").alias("_for")).distinct().join(held, F.col("_home") == F.col("_block"))
        met = going.groupBy("_to", "_part").cogroup(homes.groupBy("_home", "_for")).applyInPandas(compare, found_schema).checkpoint()
        going.unpersist()
        found = met if found is None else found.unionByName(met)
    held.unpersist()
    return found.groupBy(id_col).agg(F.slice(F.sort_array(F.collect_list(F.struct("d", "nb", carry))), 1, k).alias("nn"))
