"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, mix.

Each stage takes (spark, docs, folder), decides on all documents that the stage before kept, and
returns those it keeps.  ``run`` writes every stage's result to the shared folder and reads it back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import stored, table
from riskloom.llm.decontamination import leaked_items
from riskloom.llm.exact_copies import exact_copies
from riskloom.llm.mixing import mixed_documents
from riskloom.llm.near_copies import near_copies
from riskloom.llm.toxicity import THRESHOLD, fitting_fold, toxic_scores


def _kept(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs``, a stored table, that ``decide`` keeps, told apart by their place in it.

    ``decide`` sees that number as doc_id, so rows that repeat an id or have none are documents of their own, and
    of equal ones the first stays.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    kept = decide(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the folder's labels, does not find toxic.

    Equal texts share their fate, whatever their ids; null and empty texts stay.
    """
    own = docs.withColumnRenamed("score", "_own_score")
    scored = toxic_scores(own, table(spark, folder, "labels"), fitting_fold()).where(F.col("score") < THRESHOLD)
    return scored.drop("score").withColumnRenamed("_own_score", "score").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space: the longest, then the first.

    All null, empty and blank texts are one group.
    """
    return _kept(docs, lambda rows: exact_copies(rows).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies; those without words all stay."""
    return _kept(docs, lambda rows: near_copies(rows).where("kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark; null and empty texts hold none."""
    return _kept(docs, lambda rows: leaked_items(rows, table(spark, folder, "benchmark")).where("NOT contaminated"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents in the target shares of their sources, some more than once; texts without words go."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
