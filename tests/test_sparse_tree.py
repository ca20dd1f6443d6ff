"""Decision trees over vectors whose values are mostly 0."""

import random

import pytest
from pyspark.ml.linalg import Vectors
from riskloom.operators.sparse_tree import fit_tree


@pytest.fixture(scope="module")
def rows(spark):
    """Three numbers and an indicator for each of 60 categories; sparse and dense vectors."""
    rng, out = random.Random(5), []
    for i in range(1500):
        kind, x = rng.randrange(60), [rng.gauss(0, 1), rng.choice([-1.5, 0.0, 0.5]), rng.gauss(3, 2)]
        label = float((x[0] > 0.3) ^ (kind % 7 == 0) ^ (x[1] > 0 and x[2] < 3) ^ (rng.random() < 0.05))
        v = Vectors.sparse(63, [0, 1, 2, 3 + kind], [*x, 1.0 + kind / 10])
        out.append((i, label, Vectors.dense(v.toArray()) if i % 9 == 0 else v))
    return spark.createDataFrame(out, ["id", "label", "features"]).repartition(3, "id").cache()


def predictions(model, rows):
    return {r.id: r.prediction for r in model.transform(rows).select("id", "prediction").collect()}


@pytest.mark.parametrize("depth, alone", [(3, 400), (3, 0), (30, 100)])
def test_large_nodes_are_split_by_sums(rows, depth, alone):
    assert predictions(fit_tree(rows, depth, alone_rows=alone), rows) == predictions(fit_tree(rows, depth), rows)


def test_one_label_or_no_values(spark, rows):
    assert set(predictions(fit_tree(rows.where("label = 1"), 5, alone_rows=10), rows).values()) == {1.0}
    empty = spark.createDataFrame([(i, float(i % 3 > 0), Vectors.sparse(4, [], [])) for i in range(9)], ["id", "label", "features"])
    assert set(predictions(fit_tree(empty, 5), empty).values()) == {1.0}


def test_wide_rows_stay_small(spark):
    """1,000 rows of 2 million features each would take 8 GB if they were held whole."""
    wide = spark.range(1000).rdd.map(lambda r: (r.id, float(r.id % 2), Vectors.sparse(2_000_000, [r.id % 2, 2 * r.id + 2], [1.0, 1.0]))) \
        .toDF(["id", "label", "features"])
    assert predictions(fit_tree(wide, 2), wide) == {i: i % 2 for i in range(1000)}
