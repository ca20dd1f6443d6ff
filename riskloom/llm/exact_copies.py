"""Exact de-duplication by sorting the normalised content.

Sampled splitters deal the texts by range, each task sorts its range (spilling to disk when it
must) and compares neighbours in full.  Splitters are first letters and a hash, so what is sampled stays
small however long texts are.  A text that a third of all rows share is split over up to ``SALTS``
neighbouring ranges; only one small row per part then meets to settle the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.common import table

SALTS = 4096
#: Letters of a text that splitters hold.
HEAD = 16


def exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Group of equal texts of each document, and which document of the group stays.

    Texts are equal when they match after deleting ASCII white space; null counts as empty, and all
    blank texts are one group.  The text with the most characters stays, then the smallest doc_id.
    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.  Rows that repeat
    a doc_id each count in group_size.  Other columns of ``docs`` are ignored; no rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.length(text).alias("n_chars"),
        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("content"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("part"))
    keys = [F.substring("content", 1, HEAD).alias("head"), F.xxhash64("content").alias("hash")]
    # The complement reverses the order of ids, so the largest pair has the smallest id.
    parts = (rows.select("*", *keys).repartitionByRange("head", "hash", "part").groupBy("head", "hash", "content", "part")
             .agg(F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("order"))).alias("best"),
                  F.count("*").alias("size")))
    group = Window.partitionBy("text_sha256")
    groups = parts.select(F.sha2("content", 256).alias("text_sha256"), "part", "best", "size").select(
        "text_sha256", "part", F.bitwise_not(F.max("best").over(group)["order"]).alias("keep_id"),
        F.sum("size").over(group).alias("group_size"))
    members = rows.select("doc_id", "part", F.sha2("content", 256).alias("text_sha256"))
    return members.join(groups, ["text_sha256", "part"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of the folder."""
    return exact_copies(table(spark, folder, "documents"))
