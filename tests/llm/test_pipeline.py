import random

from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm.common import stored
from tests.llm.rows import words


def test_stages_keep_the_columns_and_drop_what_they_should(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns, name
        after = kept.count()
        assert before / 2 < after < before, name
        docs, before = kept, after
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == docs.columns
    # Every text of the mix is one of the kept documents, whole.
    given = out.groupBy("doc_id", "text").agg(F.count("*").alias("times"))
    assert given.join(docs, ["doc_id", "text"], "left_anti").isEmpty() and given.where("times > 2").isEmpty()


def rows_of(stage, spark, docs, folder):
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return sorted((r.row for r in kept.select("row").collect()))


def test_exact_rows_of_each_stage(spark, data_root):
    """Repeated and missing ids, equal rows, null and empty texts; column names that stages use themselves."""
    folder, rng = f"{data_root}/odd", random.Random(7)
    item = next(r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text and len(r.text.split()) > 9)
    long = words(rng, 300)
    edited = " ".join(long[:150] + ["new"] + long[150:])
    texts = [(1, "x y"), (1, "x  y"), (None, "x y"), (2, None), (3, ""), (None, "z"), (1, "q"), (4, "q"), (4, "q"),
             (5, " ".join(long)), (5, edited), (None, edited + " end"), (None, f"so {item} so"), (1, f"or {item}")]
    rows = [(i, t, "en", "a", 0, k, 0.5, 9, 9) for k, (i, t) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row int, score double, taken int, copy int")
    docs = stored(docs.coalesce(1), "docs")
    every = list(range(len(rows)))
    stages = dict(corpus_pipeline.STAGES)
    assert rows_of(stages["toxicity"], spark, docs, folder) == every
    assert stages["toxicity"](spark, docs, folder).where("score != 0.5").isEmpty()
    assert rows_of(stages["exact copies"], spark, docs, folder) == [1, 3, 5, 6, 9, 10, 11, 12, 13]
    assert rows_of(stages["near copies"], spark, docs, folder) == [0, 3, 4, 5, 6, 9, 12]  # 13 is nearly 12
    assert rows_of(stages["benchmark leaks"], spark, docs, folder) == every[:12]
    mixed = stages["source mix"](spark, docs, folder)
    times = {r.row: r["count"] for r in mixed.groupBy("row", "text", "taken", "copy").count().collect()}
    assert set(times) <= set(every) - {3, 4} and len(times) > 5 and set(times.values()) <= {1, 2}
    assert mixed.join(docs, ["row", "text", "taken", "copy"], "left_anti").isEmpty()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
