"""Isolation forest: unusual rows are separated from others by few random splits.

Each tree needs only a small random sample, so the trees are grown from a bounded one and then score all rows,
in batches and in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

TREES, ROWS, DEPTH = 100, 256, 8


def mean_depth(rows: int) -> float:
    """Mean depth of a search for one of ``rows`` values in a random tree, 0 for a single one."""
    return 2 * sum(1 / k for k in range(1, rows)) - 2 * (rows - 1) / rows


class IsolationForest:
    """Node ``k`` of a tree has its sides at 2k + 1 (smaller values) and 2k + 2; lengths stand at the last level."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, rows: int = ROWS, depth: int = DEPTH, seed: int = 42):
        rng, nodes = np.random.default_rng(seed), 2 ** (depth + 1) - 1
        self.depth, self.rows = depth, min(rows, len(sample))
        self.feature, self.value, self.length = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for tree in range(trees):
            open_ = [(0, 0, sample[rng.choice(len(sample), self.rows, replace=False)])]
            while open_:
                node, level, part = open_.pop()
                low, high = part.min(axis=0), part.max(axis=0)
                varied = np.flatnonzero(high > low)
                if level == depth or not len(varied):
                    self.length[tree, node] = level + mean_depth(len(part))
                    continue
                f = rng.choice(varied)
                cut = rng.uniform(low[f], high[f])
                left = part[:, f] <= cut
                if left.all():  # the draw rounded up to the largest value
                    left = part[:, f] < high[f]
                self.feature[tree, node], self.value[tree, node] = f, part[left, f].max()
                open_ += [(2 * node + 1, level + 1, part[left]), (2 * node + 2, level + 1, part[~left])]
        # A leaf hands its length down to the left, so that all rows take the same steps to the last level.
        for node in range(2 ** depth - 1):
            leaf = self.feature[:, node] < 0
            self.feature[leaf, node], self.value[leaf, node] = 0, np.inf
            self.length[leaf, 2 * node + 1] = self.length[leaf, node]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """2 ** -(mean depth / expected depth): near 1 for rows that few splits isolate."""
        n, flat, length = len(x), np.ascontiguousarray(x.T).ravel(), np.empty((len(x), len(self.feature)))
        rows = np.arange(n)
        # One tree at a time: its nodes and the places of all rows then stay in the processor's cache.
        for tree, (column, value) in enumerate(zip(self.feature * n, self.value)):
            at = np.zeros(n, np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (flat.take(column.take(at) + rows) > value.take(at))
            length[:, tree] = self.length[tree].take(at)
        return 2 ** (-length.mean(axis=1) / (mean_depth(self.rows) or 1.0))


def fit_isolation(train: DataFrame, features: Sequence[str], id_col: str, seed: int = 42) -> IsolationForest:
    """Forest over the features of the training rows, without labels.  Trees draw from ``TREES * ROWS`` random
    rows at most, which alone reach the driver."""
    sample = train.orderBy(F.xxhash64(id_col, F.lit(seed)), id_col).limit(TREES * ROWS)
    return IsolationForest(sample.select(*[F.col(f).cast("double") for f in features]).toPandas().to_numpy(), seed=seed)


def anomaly(forest: IsolationForest, features: Sequence[str]) -> Column:
    """Anomaly score of each row, from 0 to 1; missing features are not allowed."""
    @F.pandas_udf(DoubleType())
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.scores(np.column_stack(columns)))

    return score(*[F.col(f).cast("double") for f in features])
