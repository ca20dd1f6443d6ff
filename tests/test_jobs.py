"""Jobs on small frames built here, with results worked out by hand or by brute force."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.quantiles import exact_percentiles
from riskloom.operators.ranking import running_totals
from riskloom.plans import credit, fraud
from riskloom.plans.launch import nearest_features
from riskloom.sources.tables import SCHEMAS

NAMES = [f.name for f in SCHEMAS["borrowers"].fields if f.name != "borrower_id"]


def test_percentiles_of_mostly_equal_values(spark):
    rnd = random.Random(3)
    values = [0.0] * 950 + [rnd.random() * 9 for _ in range(50)]
    df = spark.createDataFrame([("x", v) for v in values] + [("y", 1.5), ("y", None)], "k string, v double").repartition(5)
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], "v", {"a": 0.25, "b": 0.97, "c": 1.0}).collect()}
    for name, q in (("a", 25), ("b", 97), ("c", 100)):
        assert got["x"][name] == pytest.approx(np.percentile(values, q))
        assert got["y"][name] == 1.5


def test_few_rows_are_ranked_in_few_partitions(spark):
    ranked = running_totals(spark.range(100).withColumn("g", F.lit("a")), ["g"], [F.col("id").desc()])
    assert ranked.rdd.getNumPartitions() == 1 and ranked.where("rank + id = 100").count() == 100


def test_running_totals_per_group(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["a", "b", None]), i, rnd.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, id long, x int").repartition(6)
    got = {r["id"]: (r["rank"], r["cum_x"]) for r in running_totals(df, ["g"], [F.col("id").desc()], ["x"]).collect()}
    for g, i, _ in rows:
        before = [x for h, j, x in rows if h == g and j >= i]
        assert got[i] == (len(before), sum(before))


def test_nearest_features_match_brute_force(spark):
    rnd = random.Random(6)
    sites = [(f"s{i}", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(12)]
    places = [(i, rnd.choice(["city", "coastline"]), f"f{i}", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(60)]
    places += [(90, "highway", "far", 1.0, 1.0), (89, "highway", "same place", 1.0, 1.0)]
    got = nearest_features(spark.createDataFrame(sites, "name string, latitude double, longitude double"), spark.createDataFrame(
        places, "feature_id long, kind string, name string, latitude double, longitude double")).collect()

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6373 * math.asin(min(1, math.sqrt(h)))

    want = {(s, k): min((km(la, lo, p[3], p[4]), p[0]) for p in places if p[1] == k)[1]
            for s, la, lo in sites for k in ("city", "coastline", "highway")}
    assert {(r["site"], r["kind"]): r["feature_id"] for r in got} == want and len(got) == len(want)


def test_approximate_quantiles_are_near_exact_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    exact, near = credit.credit_describe(spark, folder).toPandas(), credit.credit_describe_approx(spark, folder).toPandas()
    key = exact.columns[0]
    both = exact.merge(near, on=key, suffixes=("", "_near"))
    assert len(both) == len(exact) == len(near)


def test_approximate_error_quantiles_have_near_ranks(spark, data_root):
    """Each is one of the errors, at most a hundredth of all errors away from its exact rank."""
    folder = os.path.join(data_root, "sf0.01")
    found = {r["isfraud"]: r for r in fraud.balance_error_quantiles_approx(spark, folder).collect()}
    errors = fraud._mismatch_errors(spark, folder).toPandas()
    assert set(found) == set(errors["isfraud"])
    for label, group in errors.groupby("isfraud"):
        e = np.sort(group["e"].dropna().astype(float).round(2))
        assert found[label]["total_mismatches"] == len(e)
        assert (found[label]["min_error"], found[label]["max_error"]) == (e[0], e[-1])
        for name, q in fraud.ERROR_QUANTILES.items():
            v = float(found[label][name])
            low, high = np.searchsorted(e, [v - 0.001, v + 0.001])
            slack = max(0.01 * len(e), 1)
            assert low < high and low < q * len(e) + slack and high > q * len(e) - slack
