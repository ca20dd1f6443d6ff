"""Rounding, score logs with other models, deep pages and short launch rows."""

from pyspark.sql import functions as F

from riskloom.operators import evaluation as ev
from riskloom.plans import decisions


def test_sweeps_with_one_model(spark):
    scored = spark.createDataFrame([(1, "forest", 0.3, 1, 5.0), (2, "forest", 0.1, 0, 7.0)],
                                   "subject_id long, model string, score double, label int, amount double")
    grids = {"forest": [0.2, 0.5], "boosted": [0.5]}
    assert [(r.model, r.tp) for r in ev.threshold_sweep(scored, grids).orderBy("threshold").collect()] == [("forest", 1), ("forest", 0)]
    assert ev.money_sweep(scored, grids).count() == 2


def test_best_threshold_covers_every_model_in_the_log(spark, data_root, tmp_path):
    for name in ("borrowers", "model_scores"):
        df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "model_scores":
            third = df.where("model = 'forest'").withColumn("model", F.lit("third")).withColumn("score_id", -F.col("score_id") - 1)
            df = df.where("model = 'forest'").union(third)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert {r.model for r in decisions.credit_best_f1_threshold(spark, str(tmp_path)).collect()} == {"forest", "third"}
