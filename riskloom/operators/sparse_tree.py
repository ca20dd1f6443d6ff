"""Decision tree over sparse vectors.

A row keeps only its values that are not 0, so memory and work follow these and not the number of features, which
indicators make as large as the number of categories.  Nodes with many rows are split by sums that tasks add up, one
level at a time; once a node holds few rows, one task grows the rest of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskloom.operators.trees import BIN_ROWS, gain, mean

#: Bin ``cut`` and lower ones go to node ``child``, others to the one after it; a leaf has no feature (-1).
NODE = np.dtype([("feature", "i4"), ("cut", "u1"), ("child", "i4"), ("value", "f4")])
#: In place of a child: the node is to be grown on.
OPEN = -1
#: Rows of a node that one task grows on alone.
ALONE_ROWS = 100_000
#: Tasks that look for the best split of a node, each among some of the features.
SHARES = 16


def value_cuts(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Bounds between the distinct values; of too many, those that leave about equally many rows in each bin."""
    distinct, times = np.unique(values, return_counts=True)
    cuts = (distinct[:-1] + distinct[1:]) / 2
    if len(cuts) < max_bins:
        return cuts
    chosen, step, seen = [], len(values) / max_bins, np.cumsum(times)
    for k in range(len(cuts)):
        target = step * (len(chosen) + 1)
        if abs(seen[k] - target) < abs(seen[k + 1] - target):
            chosen.append(k)
    return cuts[chosen]


class Bins:
    """Bins of each feature.  One that the sample does not show to vary is only told apart by being above 0."""

    def __init__(self, sample: pd.DataFrame, size: int, max_bins: int):
        self.single, self.several = np.zeros(size), {}
        owner, place, value = flat(sample)
        order = np.argsort(place, kind="stable")
        edges = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            at, found = place[order[a]], value[order[a:b]]
            cuts = value_cuts(np.append(found, np.zeros(len(sample) - len(found))), max_bins)
            if len(cuts) == 1:
                self.single[at] = cuts[0]
            elif len(cuts):
                self.several[at] = cuts
        self.zero = (self.single < 0).astype(np.uint8)
        for at, cuts in self.several.items():
            self.zero[at] = np.searchsorted(cuts, 0.0)

    def cells(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, feature and bin of each value outside its feature's bin of 0."""
        owner, place, value = flat(rows)
        code = (value > self.single[place]).astype(np.uint8)
        for at, cuts in self.several.items():
            here = place == at
            code[here] = np.searchsorted(cuts, value[here])
        kept = code != self.zero[place]
        return owner[kept], place[kept], code[kept]


def flat(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of all values that are not 0."""
    if not len(rows):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    owner = np.repeat(np.arange(len(rows)), rows.places.map(len))
    place, value = np.concatenate(rows.places.tolist()).astype(int), np.concatenate(rows["values"].tolist()).astype(float)
    kept = value != 0
    return owner[kept], place[kept], value[kept]


def added(key: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the number of rows and of positive ones of each."""
    keys, at = np.unique(key, return_inverse=True)
    return keys, np.stack([np.bincount(at, minlength=len(keys)), np.bincount(at, label, len(keys))]).astype(float)


def best_splits(key: np.ndarray, sums: np.ndarray, total: np.ndarray, zero: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node the fall in Gini impurity by its best split (0: none helps), its feature and cut and the sums of its left side.

    ``key`` is (node * features + feature) * 256 + bin, in order; what the bins of a feature lack of the node's ``total``
    has the bin of 0.
    """
    nodes, size = total.shape[1], len(zero)
    fall, feature, cut, left = np.zeros(nodes), np.zeros(nodes, int), np.zeros(nodes, int), np.zeros((2, nodes))
    if len(key):
        first = np.flatnonzero(np.diff(key >> 8, prepend=-1))
        group = key[first] >> 8
        rest = total[:, group // size] - np.add.reduceat(sums, first, axis=1)
        key, sums = np.append(key, group << 8 | zero[group % size]), np.append(sums, rest, axis=1)
        order = np.argsort(key)
        key, sums = key[order], sums[:, order]
        first = np.flatnonzero(np.diff(key >> 8, prepend=-1))
        below = np.cumsum(sums, axis=1)
        below -= np.repeat((below - sums)[:, first], np.diff(first, append=len(key)), axis=1)
        node = (key >> 8) // size
        falls = gain(below[1], below[0], total[1, node], total[0, node])
        start = np.flatnonzero(np.diff(node, prepend=-1))
        top = np.repeat(np.maximum.reduceat(falls, start), np.diff(start, append=len(node)))
        hit = np.flatnonzero(falls == top)
        hit = hit[np.diff(node[hit], prepend=-1) != 0]
        at = node[hit]
        fall[at], feature[at], cut[at], left[:, at] = falls[hit], (key[hit] >> 8) % size, key[hit] & 255, below[:, hit]
    return fall, feature, cut, left


def sides(feature: np.ndarray, cut: np.ndarray, cells, zero: np.ndarray) -> np.ndarray:
    """Whether each row lies above the cut of the feature that is asked of it."""
    owner, place, code = cells
    above = zero[feature] > cut
    hit = place == feature[owner]
    above[owner[hit]] = code[hit] > cut[owner[hit]]
    return above


def leaves(tree: np.ndarray, rows: int, cells, zero: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    at = np.zeros(rows, int)
    while (inner := tree["feature"][at] >= 0).any():
        at = np.where(inner, tree["child"][at] + sides(tree["feature"][at], tree["cut"][at], cells, zero), at)
    return at


def level(split, feature, cut, total, left, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of one level, whose children follow from place ``end`` on, and the sums of these."""
    nodes = np.zeros(len(split), NODE)
    nodes["feature"], nodes["cut"] = np.where(split, feature, -1), np.where(split, cut, 0)
    nodes["child"], nodes["value"] = np.where(split, end + 2 * (np.cumsum(split) - 1), 0), mean(total[1], total[0])
    return nodes, np.stack([left, total - left], axis=2)[:, split].reshape(2, -1)


def fresh(total, open_: bool) -> np.ndarray:
    """Nodes without children; those that hold both labels are to be grown on if ``open_``."""
    nodes = np.zeros(total.shape[1], NODE)
    nodes["feature"], nodes["value"] = -1, mean(total[1], total[0])
    nodes["child"][(total[1] > 0) & (total[1] < total[0]) & open_] = OPEN
    return nodes


def grow(label: np.ndarray, cells, zero: np.ndarray, depth: int) -> np.ndarray:
    """The tree over rows that one task holds, level by level until no split helps."""
    slot, total, tree, end = np.zeros(len(label), int), np.array([[len(label)], [label.sum()]], float), [], 1
    for step in range(depth + 1):
        mixed = (total[1] > 0) & (total[1] < total[0]) & (step < depth)
        owner, place, code = cells
        live = mixed[slot[owner]] & (slot[owner] >= 0)
        owner, place, code = cells = owner[live], place[live], code[live]
        fall, feature, cut, left = best_splits(*added((slot[owner] * len(zero) + place) << 8 | code, label[owner]), total, zero)
        split = fall > 0
        nodes, total = level(split, feature, cut, total, left, end)
        tree.append(nodes)
        if not split.any():
            break
        end += total.shape[1]
        above = sides(feature[slot], cut[slot], cells, zero)
        slot = np.where((slot >= 0) & split[slot], 2 * (np.cumsum(split) - 1)[slot] + above, -1)
    return np.concatenate(tree)


def sparse(features: str) -> list[Column]:
    """Places and values of a vector column as arrays."""
    vector = F.unwrap_udt(features)
    values = vector["values"]
    return [F.coalesce(vector["indices"], F.transform(values, lambda _, i: i)).alias("places"), values.alias("values")]


class SparseTree:
    """A fitted tree for labels 0 and 1."""

    def __init__(self, tree: np.ndarray, bins: Bins, features: str):
        self.tree, self.bins, self.features = tree, bins, features

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with the likelier label of each row as ``prediction``, 0 if both are alike."""
        @F.pandas_udf(DoubleType())
        def likelier(places: pd.Series, values: pd.Series) -> pd.Series:
            rows = pd.DataFrame({"places": places, "values": values})
            return pd.Series((self.tree["value"][leaves(self.tree, len(rows), self.bins.cells(rows), self.bins.zero)] > 0.5).astype(float))

        return df.withColumn("prediction", likelier(*sparse(self.features)))


def fit_tree(train: DataFrame, depth: int, label: str = "label", features: str = "features", max_bins: int = 32,
             alone_rows: int = ALONE_ROWS) -> SparseTree:
    """Decision tree by Gini impurity that grows until no split helps or at ``depth``.  ``train`` is read once for each
    level with large nodes, so it should be stored."""
    rows = train.select(F.col(label).cast("double").alias("label"), *sparse(features))
    known = train.agg(F.count("*"), F.sum(F.col(label).cast("double")), F.max(F.unwrap_udt(features)["size"])).first()
    sample = rows.orderBy(F.xxhash64("places", "values", "label")).limit(BIN_ROWS).toPandas()
    size = known[2] or max(map(len, sample["values"]), default=0)  # dense vectors do not name their size
    bins = Bins(sample, size, max_bins)
    zero, start, total = bins.zero, 0, np.array([[known[0]], [known[1] or 0.0]], float)
    tree = fresh(total, depth > 0)

    def placed(batch: pd.DataFrame):
        cells = bins.cells(batch)
        return cells, leaves(tree, len(batch), cells, zero)

    def level_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            (owner, place, code), at = placed(batch)
            live = np.append(np.zeros(start, bool), large)[at[owner]]
            owner, place, code = owner[live], place[live], code[live]
            key, (n, positive) = added(((at[owner] - start) * size + place) << 8 | code, batch.label.to_numpy()[owner])
            yield pd.DataFrame({"key": key, "n": n, "positive": positive})

    def best(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("key")
        fall, feature, cut, left = best_splits(part.key.to_numpy(), part[["n", "positive"]].to_numpy().T, total, zero)
        return pd.DataFrame({"node": np.arange(len(fall)), "fall": fall, "feature": feature, "cut": cut, "n": left[0], "positive": left[1]})[fall > 0]

    for above in range(depth):
        large = (total[0] > alone_rows) & (total[1] > 0) & (total[1] < total[0])
        if not large.any():
            break
        sums = rows.mapInPandas(level_sums, "key long, n double, positive double").groupBy("key").agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
        found = sums.groupBy(F.pmod(F.shiftright("key", 8), F.lit(SHARES))).applyInPandas(
            best, "node long, fall double, feature long, cut long, n double, positive double").toPandas()
        found = found.sort_values(["fall", "feature"], ascending=[False, True]).drop_duplicates("node")
        at, split, chosen = found.node.to_numpy(int), np.zeros(len(large), bool), np.zeros((4, len(large)))
        split[at], chosen[:, at] = True, found[["feature", "cut", "n", "positive"]].to_numpy().T
        nodes, below = level(split, *chosen[:2].astype(int), total, chosen[2:], len(tree))
        # Small nodes stay open, large ones that no split helps are done.
        tree[start:] = np.where(large, nodes, tree[start:])
        start, total = len(tree), below
        tree = np.append(tree, fresh(total, above < depth - 1))
    levels = np.zeros(len(tree), int)
    for node in np.flatnonzero(tree["feature"] >= 0):
        levels[tree["child"][node]:][:2] = levels[node] + 1

    def hand_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = placed(batch)[1]
            yield batch.assign(node=at)[tree["child"][at] == OPEN]

    def finish(part: pd.DataFrame) -> pd.DataFrame:
        node = int(part.node.iloc[0])
        return pd.DataFrame({"node": [node], "nodes": [grow(part.label.to_numpy(), bins.cells(part), zero, depth - levels[node]).tobytes()]})

    open_ = rows.mapInPandas(hand_on, "label double, places array<int>, values array<double>, node long")
    grown, end = [tree], len(tree)
    for r in sorted(open_.groupBy("node").applyInPandas(finish, "node long, nodes binary").collect(), key=lambda r: r.node):
        nodes = np.frombuffer(r.nodes, NODE).copy()
        # The part's first node takes the place of the node it was grown from.
        nodes["child"][nodes["feature"] >= 0] += end - 1
        tree[r.node] = nodes[0]
        grown.append(nodes[1:])
        end += len(nodes) - 1
    return SparseTree(np.concatenate(grown), bins, features)
