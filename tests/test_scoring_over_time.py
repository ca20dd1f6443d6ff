"""Fraud models used over time: refitted week by week, and applied to arriving transactions."""

import random
import threading

import pytest
from pyspark.sql import functions as F
from riskloom.sources.tables import SCHEMAS
from riskloom.streaming import ledger

FEW = dict(forest_kw=dict(trees=5, seed=42, max_depth=5), boosted_kw=dict(rounds=3, depth=3, rate=0.3, subsample=1.0, colsample=1.0, seed=42))


def _ledger(spark, rows):
    """Made-up transactions (txn_id, step, type, amount, isFraud) with all other columns NULL."""
    df = spark.createDataFrame(rows, "txn_id long, step int, type string, amount double, isFraud int")
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["mobile_txns"].fields])


def _rows(rnd, ids, steps):
    out = []
    for i in ids:
        hit = rnd.random() < 0.2
        amount = None if rnd.random() < 0.05 else rnd.uniform(600, 900) if hit else rnd.uniform(1, 700)
        out.append((i, rnd.choice(steps), rnd.choice(["TRANSFER", "CASH_OUT", "PAYMENT"]), amount, int(hit)))
    return out


@pytest.mark.parametrize("frauds", [True, False])
def test_stream_scores_each_transaction_once(spark, tmp_path, frauds):
    rnd = random.Random(6)
    rows = [r if frauds else (*r[:4], 0) for r in _rows(rnd, range(500), range(1, 700))]
    known, late = _ledger(spark, rows), [r for r in rows if r[1] > 336]
    got = []
    for order, parts, learnt in (("a", 1, known), ("b", 3, known.where("step <= 336").orderBy("amount"))):
        model = str(tmp_path / f"model-{order}")
        scorer = ledger.saved_scorer(spark, learnt, model, settings=FEW["forest_kw"])
        source = tmp_path / f"source-{order}"
        mixed = late + late[:50] + rows[:20]  # some arrive twice
        rnd.shuffle(mixed)
        for p in range(parts):  # a new run for each part: the stream stops and starts again
            _ledger(spark, [(*r[:4], 1 - r[4]) for r in mixed[p::parts]]).coalesce(1).write.mode("append").parquet(str(source))
            out = ledger.run_scoring(spark, str(source), scorer, str(tmp_path / f"sink-{order}"), str(tmp_path / f"log-{order}"), batch_bytes=1)
            # The saved model is loaded again, not fitted on what has arrived since.
            scorer = ledger.saved_scorer(spark, known.limit(0), model)
        got.append(sorted(map(tuple, out.collect())))
    assert got[0] == got[1] and [i for i, _ in got[0]] == sorted(r[0] for r in late if r[2] != "PAYMENT")
    scores, label = dict(got[0]), {r[0]: r[4] for r in rows}
    assert all(0 <= s <= 1 for s in scores.values())
    if frauds:
        mean = {k: sum(s for i, s in scores.items() if label[i] == k) / sum(label[i] == k for i in scores) for k in (0, 1)}
        assert mean[1] > mean[0] + 0.2
    else:
        assert set(scores.values()) == {0.0}
