import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm.toxicity import document_toxicity, fit_pu, toxic_scores
from tests.llm.rows import documents, odd_texts, words


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = document_toxicity(spark, folder)
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = rows.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert all((zlib.crc32(str(i).encode()) % 4 == 2) for i in held.doc_id)
    toxic = held.toxic == 1
    assert held.predicted[toxic].mean() > 0.85 and held.predicted[~toxic].mean() < 0.02
    assert held.score.between(0, 1).all()


def test_odd_texts_and_no_labels(spark):
    rng = random.Random(5)
    texts = odd_texts() + [" ".join(words(rng, 30) + ["vile"] * (i % 4 == 0)) for i in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int((i - 10) % 4 == 0)) for i in range(10, 150)] + [(10, 1), (999, 1), (11, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxic_scores(docs, labels, F.lit(True)).collect()}
    assert len(got) == len(texts) and got[0] == got[1] == got[2]
    assert min(got[i] for i in range(10, 210, 4)) > max(got[i] for i in range(11, 210, 4))
    none = toxic_scores(docs, labels.limit(0), F.lit(True)).agg(F.count_distinct("score")).first()[0]
    assert none == 1 and toxic_scores(docs.limit(0), labels, F.lit(True)).count() == 0


def test_hidden_positives_are_not_learnt_as_clean():
    """A fifth of the unlabelled sets are toxic; they still score above the clean ones."""
    sets = [np.array([1, 10 + i % 5]) for i in range(150)] + [np.array([2, 10 + i % 5]) for i in range(400)]
    toxic = np.arange(550) < 50
    weights, bias = fit_pu([s.astype(np.int32) for s in sets], toxic, 0.2)
    assert bias + weights[1] > 0 > bias + weights[2]
