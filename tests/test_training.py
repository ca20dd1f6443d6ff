"""Models: they learn, score each row by itself, and take statistics from training rows only."""

import math
import random
import tracemalloc

import numpy as np

from riskloom.operators.isolation import IsolationForest, mean_depth

FEW = dict(forest_kw=dict(trees=10, seed=42, max_depth=6), boosted_kw=dict(rounds=6, depth=3, rate=0.3, subsample=0.9, colsample=0.9, seed=42))


def test_isolation_forest_finds_outliers():
    rng = np.random.default_rng(1)
    rows = np.concatenate([rng.normal(size=(2000, 3)), [[9, 9, 9], [-9, 8, -12]]])
    scores = IsolationForest(rows[::2]).scores(rows)
    assert set(np.argsort(scores)[-2:]) == {2000, 2001} and scores[2000] > 0.7
    assert mean_depth(3) == 5 / 3 and mean_depth(1) == 0
    same = IsolationForest(np.ones((5, 2))).scores(np.ones((3, 2)))
    assert len(set(same)) == 1  # nothing to split


def test_isolation_scores_follow_the_trees_in_little_memory():
    rng = np.random.default_rng(2)
    rows = np.column_stack([rng.normal(size=20_000), rng.integers(0, 3, 20_000)])
    forest = IsolationForest(rows, trees=40, rows=30)
    tracemalloc.start()
    scores = forest.scores(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Little more than the length that each tree gives each row.
    assert peak < 12 * len(rows) * 40

    def length(tree, row, node=0):
        while 2 * node + 2 < forest.feature.shape[1]:
            node = 2 * node + 1 + (row[forest.feature[tree, node]] > forest.value[tree, node])
        return forest.length[tree, node]

    for i in range(0, len(rows), 997):
        mean = np.mean([length(t, rows[i]) for t in range(40)])
        assert math.isclose(scores[i], 2 ** (-mean / mean_depth(30)))
