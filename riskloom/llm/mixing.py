"""Mix sources to target weights by Sainte-Lague apportionment.

The mix is dealt in blocks of equal word count.  Highest quotients (target / 1, / 3, / 5, ...) give
each source a whole number of blocks, and each shard of a source its part of them.  A shard's
documents stand in a seeded order on a ring; its blocks are taken from there one after another,
going round again when a source is repeated.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.common import stored, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Words that each source (source, source_size) should give.

    Sources in code point order, null last, weigh ``weights`` in turn.  Together they give ``share``
    times all words, none more than ``most`` times its own; what is above goes to the others by weight.
    The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * F.lit(most)
    # Sources reach their cap in order of cap / weight; the rest shares what the capped ones leave.
    fill = Window.orderBy((cap / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) * F.lit(share) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    level = weighed.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") < cap)
    # The first source below its cap sets the level for all after it.
    level = level.withColumn("level", F.min(F.when(F.col("free"), F.struct(cap / F.col("weight"), F.col("level")))).over(Window.partitionBy())["level"])
    return level.select("source", "source_size", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target"))


def apportion(rows: DataFrame, votes: str, seats: Column, group: list[str]) -> DataFrame:
    """Whole ``seats`` per row within each group by highest quotients votes / (2k + 1).

    Adds column seats.  Only quotients near the cut are ranked: the seats below them are certain.
    Ties go to the first row in the order of its other columns.
    """
    all_of = Window.partitionBy(*group)
    named = [c for c in rows.columns if c != votes]
    near = rows.withColumn("_all", seats).withColumn("_sum", F.sum(votes).over(all_of)).withColumn("_n", F.count("*").over(all_of))
    fair = F.when(F.col("_sum") > 0, F.col(votes) * F.col("_all") / F.col("_sum")).otherwise(0.0)
    slack = F.ceil(F.col("_n") * F.when(F.col("_sum") > 0, F.col(votes) / F.col("_sum")).otherwise(0.0)) + 2
    near = near.withColumn("_low", F.greatest(F.floor(fair) - slack, F.lit(0)).cast("long")).withColumn("_high", (F.floor(fair) + slack).cast("long"))
    near = near.withColumn("_left", F.col("_all") - F.sum("_low").over(all_of))
    ranked = near.withColumn("_k", F.explode(F.sequence("_low", "_high"))).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*group).orderBy((F.col(votes) / (2 * F.col("_k") + 1)).desc(), *named, "_k")))
    won = F.sum(((F.col("_rank") <= F.col("_left")) & (F.col(votes) > 0)).cast("long"))
    return ranked.groupBy(*rows.columns).agg((F.first("_low") + won).alias("seats"))


def _placed(docs: DataFrame, share: float, most: float, block: int, shard_words: int, seed: int) -> DataFrame:
    """What ``mix_sources`` returns, with row, the number of each input row (monotonically_increasing_id)."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size"), F.monotonically_increasing_id().alias("row")), "sizes")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    words = per_source.agg(F.sum("source_size")).first()[0] or 0
    shards = max(1, ceil(words / shard_words))
    targets = source_targets(per_source, share, most)
    blocks = apportion(targets, "target", F.round(F.sum("target").over(Window.partitionBy()) / block).cast("long"), [])
    dealt = sizes.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)))
    cells = dealt.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"))
    cells = cells.join(blocks.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    quotas = apportion(cells.withColumnRenamed("seats", "source_blocks"), "cell_size", F.col("source_blocks"), ["source"])
    quota = F.least(F.col("seats") * block, (F.col("cell_size") * most).cast("long"))
    quotas = quotas.select(F.col("source").alias("_s"), F.col("shard").alias("_d"), "source_size", "target", "cell_size", quota.alias("quota"))
    ring = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size", "row")
    placed = dealt.withColumn("end", F.sum("size").over(ring.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(quotas, F.col("source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_d")))
    rounds = F.when(F.col("cell_size") > 0, F.floor(F.col("quota") / F.col("cell_size"))).otherwise(0)
    placed = placed.withColumn("rounds", rounds).withColumn("rest", F.col("quota") - F.col("rounds") * F.col("cell_size"))
    begin = F.col("end") - F.col("size")
    partial = F.greatest(F.lit(0), F.least("end", "rest") - begin)
    return placed.select("row", "doc_id", "size", "source_size", "target", (F.col("rounds") * F.col("size") + partial).cast("long").alias("taken"))


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0, block: int = 16,
                shard_words: int = 1 << 22, seed: int = 17) -> DataFrame:
    """Words that the mix takes from each document.

    Returns doc_id, size, source_size, target and taken, which counts repeats.  Null and blank texts
    have size 0 and give nothing; a null source is a source of its own.  ``block`` is the words of a block,
    ``shard_words`` the mean words of a shard, so no task orders more than one shard of one source.
    Equal input gives equal output.
    """
    return _placed(docs, share, most, block, shard_words, seed).drop("row")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix of all documents of the folder, half as large again as the corpus."""
    return mix_sources(table(spark, folder, "documents"))


def mixed_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0, block: int = 16,
                    shard_words: int = 1 << 22, seed: int = 17) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is taken, whole and with all its columns.

    Where the mix takes a part of a text, the text is given once more if that is half of it or more, else not;
    this concerns one text in each shard of a source.  Rows that repeat a doc_id are separate texts.
    """
    mix = _placed(docs, share, most, block, shard_words, seed)
    times = F.when(F.col("size") > 0, F.floor((2 * F.col("taken") + F.col("size")) / (2 * F.col("size")))).otherwise(0)
    mix = mix.select(F.col("row").alias("_mixed_row"), times.cast("int").alias("_times")).where("_times > 0")
    rows = docs.withColumn("_mixed_row", F.monotonically_increasing_id()).join(mix, "_mixed_row")
    return rows.withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)
