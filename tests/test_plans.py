"""Plan checks: row-level jobs never gather rows into one partition, scans are
pruned, and the generic helpers behave."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators.ranking import renumber
from riskloom.operators.relational import normalize_names, unwrap_singletons
from riskloom.plans import credit, decisions, fraud, launch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


ROW_LEVEL_JOBS = [decisions.credit_gains_curve, decisions.fraud_gains_points, credit.credit_stratified_split,
                  credit.credit_describe, launch.launch_table_build, decisions.fraud_ranking_metrics,
                  fraud.balance_error_quantiles]


@pytest.mark.parametrize("job", ROW_LEVEL_JOBS, ids=[j.__name__ for j in ROW_LEVEL_JOBS])
def test_no_single_partition_exchange(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in plan


def test_scan_is_pruned_and_filtered(spark, data_root):
    plan = _plan(fraud.flag_rule_audit(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<txn_id:bigint,type:string,amount:double,isFraud:int,isFlaggedFraud:int>" in plan
    scores = decisions.fraud_threshold_sweep(spark, os.path.join(data_root, "sf0.001"))
    assert "EqualTo(subject_kind,txn)" in _plan(scores)


def test_unwrap_and_names(spark):
    df = spark.createDataFrame([(["a"], [1]), (["a", "b"], [2]), ([], [3])], "p array<string>, c array<int>")
    out = unwrap_singletons(df, ["p", "c"]).collect()
    assert [tuple(r) for r in out] == [("a", 1)]
    named = spark.createDataFrame([(1, 2)], "`a b` int, c int")
    assert normalize_names(named).columns == ["a_b", "c"]
    with pytest.raises(ValueError):
        normalize_names(spark.createDataFrame([(1, 2)], "`a b` int, a_b int"))


def test_renumber_is_gapless(spark):
    df = spark.range(0, 500).withColumn("k", (F.col("id") * 7) % 13).repartition(4)
    out = renumber(df, [F.col("k").asc(), F.col("id").asc()], "n").toPandas()
    exp = out.sort_values(["k", "id"]).reset_index(drop=True)
    assert exp["n"].tolist() == list(range(1, 501))


def test_head_tail(spark):
    from riskloom.operators.relational import head_tail

    df = spark.range(10)
    assert [r[0] for r in head_tail(df, 3, ["id"]).collect()] == [0, 1, 2]
    assert [r[0] for r in head_tail(df, 2, ["id"], "tail").collect()] == [9, 8]
