"""Scorecards: bins and weights equal a plain count, and predictions add up to the positives."""

import math
import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators.scorecard import predicted, scorecard

COLUMNS = ["age", "debt"]


def _plain_bins(rows, place):
    filled = sorted(r[place] for r in rows if r[place] is not None)
    out = {}
    for r in rows:
        v = r[place]
        b = 0 if v is None else 10 * sum(x < v for x in filled) // len(filled) + 1
        out.setdefault(b, []).append((v, r[2] == 1))
    return out


def test_scorecard_equals_plain_counts(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(900):
        age, debt = rnd.choice([None, *range(20, 60)]), rnd.choice([0.0, 0.0, rnd.random()])
        rows.append((age, debt, rnd.choice([None, 0, 0]) if rnd.random() > (age or 20) / 80 else 1))
    df = spark.createDataFrame(rows, "age int, debt double, late int").repartition(4)
    card = scorecard(df, COLUMNS, F.col("late") == 1).collect()
    got = {(r.column_name, r.bin): r for r in card}
    hits = sum(r[2] == 1 for r in rows)
    expected = {("base", 0)}
    for place, column in enumerate(COLUMNS):
        for b, members in _plain_bins(rows, place).items():
            expected.add((column, b))
            r, d, n = got[column, b], sum(h for _, h in members), len(members)
            assert (r.rows, r.positives) == (n, d)
            assert (r.low, r.high) == ((None, None) if b == 0 else (min(members)[0], max(members)[0]))
            assert r.woe == pytest.approx(math.log((d + .5) / (hits + .5) / ((n - d + .5) / (len(rows) - hits + .5))))
    assert set(got) == expected and len(card) == len(expected)
    p = df.select(predicted(df, card, COLUMNS).alias("p"), (F.coalesce("late", F.lit(0)) == 1).alias("hit"))
    mean = p.groupBy("hit").agg(F.avg("p")).collect()
    assert p.agg(F.avg("p")).first()[0] == pytest.approx(hits / len(rows), rel=1e-3)
    assert dict(mean)[True] > dict(mean)[False] + 0.02


@pytest.mark.parametrize("rows", [[], [(30, None, 0), (None, None, None)]])
def test_scorecard_without_both_classes(spark, rows):
    df = spark.createDataFrame(rows, "age int, debt double, late int")
    card = {(r.column_name, r.bin): r for r in scorecard(df, COLUMNS, F.col("late") == 1).collect()}
    assert set(card) == {("base", 0)} | ({("age", 0), ("age", 1), ("debt", 0)} if rows else set())
    assert card["base", 0].points == pytest.approx(math.log(0.5 / 2.5) if rows else 0)
    assert all(r.points == 0 for k, r in card.items() if k[0] != "base")
