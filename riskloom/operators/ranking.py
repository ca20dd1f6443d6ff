"""Ranks and running totals over a global order, without a single-task window.

A window ``partitionBy(model).orderBy(score)`` sends every row of a model to
one task. Here the rows are range-partitioned on the full sort key (group
columns, then the order columns, ending in a unique id so heavy ties still
spread), each partition is scanned once for local counts and sums, the
per-partition totals (a few rows per partition) are turned into offsets, and
the offsets are broadcast back. The work is one shuffle plus one checkpoint
write, and stays balanced whatever the group sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import work_dir


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                   values: Sequence[str] = (), rank_col: str = "rank",
                   num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` within each ``by`` group along ``order`` and the
    inclusive running sum ``cum_<v>`` of each numeric column in ``values``.

    ``order`` must make the order total (end it with a unique id) for ranks to
    be repeatable. Groups are expected to be few (models, labels, column
    names): their per-partition offsets are broadcast.
    """
    by, values = list(by), list(values)
    spark = df.sparkSession
    # Without a number, Spark joins neighbouring ranges of few rows.
    n = [num_partitions] if num_partitions else []
    ordered = df.repartitionByRange(*n, *[F.col(b).asc_nulls_first() for b in by], *order) \
        .sortWithinPartitions(*[F.col(b).asc_nulls_first() for b in by], *order) \
        .withColumn("_pid", F.spark_partition_id())
    # The sampled range bounds depend on the order rows arrive in, so two
    # executions of the exchange may cut differently. Materialising the sorted,
    # partition-tagged rows once (a reliable checkpoint in the shared folder)
    # gives the scan and the totals the same partitions, and cuts lineage.
    work_dir(spark, "ranks")
    ordered = ordered.checkpoint(eager=True)
    # On the stored, sorted partitions this id is the partition id shifted left 33 bits plus
    # the row's position in the partition, so it follows the global order.
    ordered = ordered.withColumn("_pos", F.monotonically_increasing_id())
    totals = ordered.groupBy("_pid", *by).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"),
        *[F.sum(F.col(v).cast("double")).alias(f"_tot_{v}") for v in values])
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_o_pid"), *[F.col(b).alias(f"_o_{b}") for b in by], "_first",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_tot_{v}").over(earlier), F.lit(0.0)).alias(f"_off_{v}") for v in values])
    # A window group is one group's rows of one partition, never a whole group.
    here = Window.partitionBy("_pid", *by).orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ordered.select("*", *[F.coalesce(F.sum(F.col(v).cast("double")).over(here), F.lit(0.0)).alias(f"_run_{v}")
                                  for v in values])
    same = [F.col("_pid") == F.col("_o_pid")] + [F.col(b).eqNullSafe(F.col(f"_o_{b}")) for b in by]
    return local.join(F.broadcast(offsets), same, "inner").select(
        *df.columns, (F.col("_pos") - F.col("_first") + 1 + F.col("_off")).cast("long").alias(rank_col),
        *[(F.col(f"_run_{v}") + F.coalesce(f"_off_{v}", F.lit(0.0))).alias(f"cum_{v}") for v in values])


def gains_rows(scored: DataFrame, model: str = "model", score: str = "score",
               label: str = "label", id_col: str = "subject_id") -> DataFrame:
    """Every scored row with its rank (score descending, id ascending), the group size n,
    total positives and cumulative positives up to and including the row."""
    ranked = running_totals(scored.select(model, score, label, id_col), [model],
                            [F.col(score).desc(), F.col(id_col).asc()], [label], rank_col="rank")
    # Counted on the stored ranking, so the scores are not computed again.
    sizes = ranked.groupBy(model).agg(F.count(F.lit(1)).alias("n"), F.sum(label).cast("long").alias("positives"))
    return ranked.join(F.broadcast(sizes), model).withColumn(
        "cum_pos", F.col(f"cum_{label}").cast("long")).drop(f"cum_{label}")


def gains_curve(scored: DataFrame, **kw) -> DataFrame:
    """Full cumulative gains curve: one row per (model, rank)."""
    g = gains_rows(scored, **kw)
    return g.select("model", "rank", F.col(kw.get("id_col", "subject_id")).alias("id"),
                    (F.col("rank") / F.col("n")).alias("population_pct"),
                    F.try_divide(F.col("cum_pos").cast("double"), F.col("positives")).alias("gain_pct"))


def gains_at(gains: DataFrame, name: str, points: Column, rank: Column) -> DataFrame:
    """The ``gains_rows`` at one rank for each of ``points`` (an array), added as column ``name``.

    ``rank`` gives the 1-based rank from the point and the model's size n.
    """
    sizes = gains.groupBy("model").agg(F.count(F.lit(1)).alias("n"))
    wanted = sizes.withColumn(name, F.explode(points)).select("model", name, rank.cast("long").alias("rank"))
    rows = gains.select("model", "rank", "n", "positives", "cum_pos")
    return rows.join(F.broadcast(wanted), ["model", "rank"], "inner")


def capture_at_budget(scored: DataFrame, budgets: Sequence[float], **kw) -> DataFrame:
    """Share of positives among the top ceil(budget x n) rows, and lift over random review."""
    grid = F.array(*[F.lit(float(x)) for x in budgets])
    full = gains_at(gains_rows(scored, **kw), "budget", grid, F.ceil(F.col("budget") * F.col("n")))
    rate = F.try_divide(F.col("cum_pos").cast("double"), F.col("positives"))
    return full.select("model", "budget", F.col("rank").alias("reviewed"),
                       F.coalesce(F.col("cum_pos"), F.lit(0)).cast("long").alias("captured"),
                       rate.alias("capture_rate"), (rate / F.col("budget")).alias("lift"))


def renumber(df: DataFrame, order: Sequence[Column], out: str = "row_number") -> DataFrame:
    """Gapless 1..n over the whole frame in ``order`` (end it with a unique id),
    computed with the range-partitioned rank rather than a single-task window."""
    return running_totals(df.withColumn("_all", F.lit(0)), ["_all"], list(order), rank_col=out).drop("_all")
