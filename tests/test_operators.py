"""Unit tests of the operators on small frames built here, checked against
brute-force computations."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.functions.scalars import haversine_km, outcome_text, percent
from riskloom.operators import evaluation as ev
from riskloom.operators.profiling import histogram
from riskloom.operators.quantiles import exact_percentiles
from riskloom.operators.ranking import running_totals


def test_running_totals_matches_sorted_cumsum(spark):
    rnd = random.Random(7)
    rows = [(g, rnd.choice([0.1, 0.2, 0.5, 0.9]), i, rnd.randint(0, 1)) for i in range(600)
            for g in (["a"] if i % 3 else ["b"])]
    df = spark.createDataFrame(rows, "g string, s double, id long, y long").repartition(5)
    got = running_totals(df, ["g"], [F.col("s").desc(), F.col("id").asc()], ["y"], num_partitions=7).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "s", "id", "y"]).sort_values(["g", "s", "id"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    pdf["cum_y"] = pdf.groupby("g")["y"].cumsum()
    m = got.merge(pdf, on=["g", "id"], suffixes=("", "_exp"))
    assert len(m) == len(rows)
    assert (m["rank"] == m["rank_exp"]).all()
    assert (m["cum_y"] == m["cum_y_exp"]).all()


def test_exact_percentiles_match_numpy(spark):
    rnd = random.Random(3)
    rows = [(k, float(rnd.randint(0, 50))) for k in ("x", "y") for _ in range(101 if k == "x" else 8)]
    rows.append(("x", None))
    df = spark.createDataFrame(rows, "k string, v double")
    got = exact_percentiles(df, ["k"], "v", {"p25": 0.25, "p50": 0.5, "p95": 0.95}).toPandas().set_index("k")
    for k in ("x", "y"):
        vals = np.array([v for kk, v in rows if kk == k and v is not None])
        for name, q in {"p25": 0.25, "p50": 0.5, "p95": 0.95}.items():
            assert got.loc[k, name] == pytest.approx(np.quantile(vals, q))


def test_median_of_four_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert exact_percentiles(df, [], "v", {"m": 0.5}).first()["m"] == 2.5


def test_ranking_metrics_six_rows(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0)]
    df = spark.createDataFrame([("m", i, s, y) for i, (s, y) in enumerate(rows)],
                               "model string, subject_id long, score double, label int")
    r = ev.ranking_metrics(df).first()
    assert r["roc_auc"] == pytest.approx(13 / 18)
    assert r["average_precision"] == pytest.approx(34 / 45)
    assert r["n"] == 6 and r["positives"] == 3


def test_threshold_sweep_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [("m", i, round(rnd.random(), 2), rnd.randint(0, 1)) for i in range(300)]
    rows += [("m", 1000, 0.2, 1), ("m", 1001, 0.5, 0)]
    df = spark.createDataFrame(rows, "model string, subject_id long, score double, label int")
    grid = [0.05, 0.1, 0.2, 0.3, 0.5]
    got = ev.threshold_sweep(df, {"m": grid}).toPandas().set_index("threshold")
    for t in grid:
        tp = sum(1 for *_, s, y in rows if s > t and y == 1)
        fp = sum(1 for *_, s, y in rows if s > t and y == 0)
        assert got.loc[t, "tp"] == tp and got.loc[t, "fp"] == fp
        assert got.loc[t, "tn"] + got.loc[t, "fp"] + got.loc[t, "fn"] + got.loc[t, "tp"] == len(rows)


def test_histogram_edges_and_constant(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [0, 1, 2, 3, 4, 5, 10]] + [("c", 7.0), ("c", 7.0)],
                               "column_name string, value double")
    h = histogram(df, ["column_name"], 5).toPandas()
    a = h[h.column_name == "a"].sort_values("bin")
    assert a["count"].tolist() == [2, 2, 2, 0, 1]
    c = h[h.column_name == "c"]
    assert c["count"].sum() == 2 and c["lower"].min() == 6.5 and c["upper"].max() == pytest.approx(7.5)


def test_haversine_radius(spark):
    r = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first()
    assert r["d"] == pytest.approx(111.2298, abs=1e-4)


def test_outcome_text_python_spelling(spark):
    df = spark.createDataFrame([(True, "ASDS"), (None, None), (False, None)], "s boolean, k string")
    assert [r[0] for r in df.select(outcome_text("s", "k")).collect()] == ["True ASDS", "None None", "False None"]


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 80000)], "a long, b long")
    assert df.select(percent("a", "b", 4)).first()[0] == 0.0013


def test_nearest_matches_brute_force(spark):
    from riskloom.operators.neighbours import euclidean, manhattan, nearest

    rnd = random.Random(5)
    pts = [(i, [float(rnd.randint(0, 4)) for _ in range(3)], i % 3, rnd.randint(0, 1)) for i in range(60)]
    df = spark.createDataFrame(pts, "id long, x array<double>, fold int, y int")
    for dist, fn in ((euclidean, lambda a, b: math.dist(a, b)), (manhattan, lambda a, b: sum(abs(p - q) for p, q in zip(a, b)))):
        got = {r["id"]: [n["nb"] for n in r["nn"]] for r in
               nearest(df, 4, dist, lambda a, b: F.col(a + "fold") != F.col(b + "fold"), "id", ["y"]).collect()}
        for i, x, f, _ in pts:
            exp = sorted(((fn(x, x2), j) for j, x2, f2, _ in pts if f2 != f), key=lambda t: (round(t[0], 9), t[1]))[:4]
            assert got[i] == [j for _, j in exp]


def test_mixed_nearest_matches_brute_force_over_many_blocks(spark, monkeypatch):
    from riskloom.operators import neighbours

    monkeypatch.setattr(neighbours, "BLOCK", 8)
    rnd = random.Random(3)
    # Values of "a" are rare and far apart, some points have none.
    heavy = {place: 40.0 + place for place in range(30)} | {-1: 0.0}
    pts = [(i, i % 2, float(rnd.randint(0, 9)), float(i % 7), place, heavy[place], i % 3, 2.0)
           for i in range(150) for place in [rnd.randint(-1, 29)]]
    df = spark.createDataFrame(pts, "id long, y int, u double, v double, a int, a_weight double, b int, b_weight double")
    got = {r["id"]: [(n["d"], n["nb"], n["y"]) for n in r["nn"]] for r in
           neighbours.nearest_mixed(df, 4, "id", "y", ["u", "v"], ["a", "b"]).collect()}

    def apart(p, q):
        return (p[2] - q[2]) ** 2 + (p[3] - q[3]) ** 2 + (p[4] != q[4]) * (p[5] + q[5]) + (p[6] != q[6]) * (p[7] + q[7])

    assert got == {p[0]: sorted((apart(p, q), q[0], q[1]) for q in pts if q[0] != p[0])[:4] for p in pts}


def test_calibration_bands_keep_decimal_scores_in_place(spark):
    from riskloom.plans.decisions import calibration_by_score

    rows = [("m", 1, 0.3, 1), ("m", 2, 0.29, 0), ("m", 3, 1.0, 1), ("m", 4, 0.0, 0)]
    df = spark.createDataFrame(rows, "model string, subject_id long, score double, label int")
    got = {r["band"]: r["rows"] for r in calibration_by_score(df).collect()}
    assert got == {3: 1, 2: 1, 9: 1, 0: 1}
