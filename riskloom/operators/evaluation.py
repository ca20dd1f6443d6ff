"""Scored tables and decision analysis: sweeps, confusion counts, ranking metrics.

A scored table has one row per (subject, model) with a 0/1 label and a score.
Every sweep here is one pass over it: each row is given the number of grid
thresholds strictly below its score, rows are counted per (model, bucket), and
the per-threshold counts are suffix sums over at most T + 1 small rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scalars import as_money, ratio_or_zero
from riskloom.operators.ranking import running_totals
from riskloom.operators.relational import latest_per_key


def decimal_grid(start: str, stop: str, step: str) -> list[float]:
    """Inclusive grid of exact decimals (no accumulated float drift), as doubles."""
    a, b, s = Decimal(start), Decimal(stop), Decimal(step)
    out = []
    while a <= b:
        out.append(float(a))
        a += s
    return out


def latest_scores(scores: DataFrame, kind: str) -> DataFrame:
    """Current score per (subject, model): latest scored_at, then the larger score_id.

    The log is clustered on subject_id once; the per-(subject, model) aggregate
    and the later join to the labels on subject_id both reuse that partitioning.
    """
    s = scores.filter(F.col("subject_kind") == kind).select(
        "subject_id", "model", "score", "scored_at", "score_id").repartition("subject_id")
    return latest_per_key(s, ["subject_id", "model"], ["scored_at", "score_id"], ["score"])


def scored_set(scores: DataFrame, kind: str, subjects: DataFrame, id_col: str,
               label_col: str, extra: Sequence[str] = ()) -> DataFrame:
    """(subject_id, model, score, label, extra...) for subjects with a non-null current score."""
    cur = latest_scores(scores, kind).filter(F.col("score").isNotNull()).select(
        "subject_id", "model", "score")
    lab = subjects.select(F.col(id_col).alias("subject_id"), F.col(label_col).alias("label"), *extra)
    return cur.join(lab, "subject_id", "inner")


def _grid_frame(df: DataFrame, grids: Mapping[str, Sequence[float]]) -> DataFrame:
    rows = [(m, i + 1, float(t)) for m, ts in grids.items() for i, t in enumerate(sorted(ts))]
    return df.sparkSession.createDataFrame(rows, "model string, idx int, threshold double")


def _bucket(grids: Mapping[str, Sequence[float]], model: str, score: str):
    """Number of the model's thresholds strictly below the score (rows flagged at idx <= bucket)."""
    expr = None
    for m, ts in grids.items():
        arr = F.array(*[F.lit(float(t)) for t in sorted(ts)])
        b = F.size(F.filter(arr, lambda t: t < F.col(score)))
        expr = F.when(F.col(model) == m, b) if expr is None else expr.when(F.col(model) == m, b)
    return expr


def sweep_counts(scored: DataFrame, grids: Mapping[str, Sequence[float]], amount: str | None = None,
                 model: str = "model", score: str = "score", label: str = "label") -> DataFrame:
    """Per (model, threshold): n, positives, flagged, tp and, with ``amount``, the
    exact money of all positives and of flagged positives."""
    pos = F.col(label) == 1
    aggs = [F.count(F.lit(1)).alias("bn"), F.count_if(pos).cast("long").alias("bp")]
    if amount:
        aggs.append(F.sum(F.when(pos, as_money(amount))).alias("bm"))
    b = scored.filter(F.col(model).isin(list(grids))).groupBy(
        F.col(model).alias("model"), _bucket(grids, model, score).alias("bucket")).agg(*aggs)
    # Grid rows plus one sentinel row (idx 0) per model that every bucket reaches:
    # its sums are the model totals, spread to the model's rows by a window over
    # at most T + 1 rows, so the bucket aggregate is computed once.
    grid = _grid_frame(scored, grids).unionByName(
        scored.sparkSession.createDataFrame([(m, 0, None) for m in grids], "model string, idx int, threshold double"))
    hit = grid.join(b, (grid.model == b.model) & (b.bucket >= grid.idx), "left").groupBy(
        grid.model, grid.idx, grid.threshold).agg(
        F.coalesce(F.sum("bn"), F.lit(0)).cast("long").alias("flagged"),
        F.coalesce(F.sum("bp"), F.lit(0)).cast("long").alias("tp"),
        *([F.sum("bm").alias("flagged_pos_money")] if amount else []))
    w = Window.partitionBy("model")

    def total(c):
        return F.max(F.when(F.col("idx") == 0, F.col(c))).over(w)

    out = hit.select("*", total("flagged").alias("n"), total("tp").alias("positives"),
                     *([total("flagged_pos_money").alias("pos_money")] if amount else []))
    # A model without scores has no rows.
    return out.filter((F.col("idx") > 0) & (F.col("n") > 0)).drop("idx")


def threshold_sweep(scored: DataFrame, grids: Mapping[str, Sequence[float]]) -> DataFrame:
    """Confusion counts, precision, recall, F1 and flagged share per (model, threshold)."""
    c = sweep_counts(scored, grids)
    fp = F.col("flagged") - F.col("tp")
    fn = F.col("positives") - F.col("tp")
    tn = F.col("n") - F.col("positives") - fp
    out = c.select("model", "threshold", tn.cast("long").alias("tn"), fp.cast("long").alias("fp"),
                   fn.cast("long").alias("fn"), F.col("tp").cast("long").alias("tp"),
                   ratio_or_zero("tp", "flagged").alias("precision"),
                   ratio_or_zero("tp", "positives").alias("recall"),
                   (F.col("flagged") / F.col("n")).alias("flagged_share"))
    f1 = ratio_or_zero(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1).select(
        "model", "threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "flagged_share")


def best_f1(sweep: DataFrame) -> DataFrame:
    """Per model, the sweep row with the highest F1, the lowest threshold on a tie."""
    pick = F.max_by(F.struct(*[c for c in sweep.columns if c != "model"]),
                    F.struct(F.col("f1"), -F.col("threshold")))
    g = sweep.groupBy("model").agg(pick.alias("r"))
    return g.select("model", "r.*")


def money_sweep(scored: DataFrame, grids: Mapping[str, Sequence[float]],
                amount: str = "amount") -> DataFrame:
    """Per (model, thr): fraud money lost, share saved, flagged rows and share, recall."""
    c = sweep_counts(scored, grids, amount=amount)
    lost = F.coalesce(F.col("pos_money"), F.lit(0)) - F.coalesce(F.col("flagged_pos_money"), F.lit(0))
    saved = F.lit(1.0) - F.try_divide(lost.cast("double"),
                                      F.when(F.col("pos_money") != 0, F.col("pos_money")).cast("double"))
    return c.select("model", F.col("threshold").alias("thr"), lost.cast("double").alias("money_lost"),
                    saved.alias("saved_pct"), F.col("flagged").cast("long").alias("flagged"),
                    (F.col("flagged") / F.col("n")).alias("flagged_pct"),
                    F.try_divide(F.col("tp").cast("double"), F.col("positives")).alias("recall"))


def pick_operating_point(sweep: DataFrame, rule: str, where, rank_by) -> DataFrame:
    """Per model, the qualifying sweep row that maximises ``rank_by``; a model with
    none keeps a row of nulls."""
    cols = [c for c in sweep.columns if c != "model"]
    chosen = sweep.filter(where).groupBy("model").agg(
        F.max_by(F.struct(*cols), rank_by).alias("r")).select("model", "r.*")
    models = sweep.select("model").distinct()
    return models.join(chosen, "model", "left").select("model", F.lit(rule).alias("rule"), *cols)


def confusion_at(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """tn, fp, fn, tp per model at the per-model ``thresholds`` (model, threshold); small, broadcast."""
    j = scored.join(F.broadcast(thresholds), "model")
    flag = F.col("score") > F.col("threshold")
    pos = F.col("label") == 1
    return j.groupBy("model", "threshold").agg(
        F.count_if(~flag & ~pos).cast("long").alias("tn"), F.count_if(flag & ~pos).cast("long").alias("fp"),
        F.count_if(~flag & pos).cast("long").alias("fn"), F.count_if(flag & pos).cast("long").alias("tp"))


def with_rates(conf: DataFrame) -> DataFrame:
    p = ratio_or_zero("tp", F.col("tp") + F.col("fp"))
    r = ratio_or_zero("tp", F.col("tp") + F.col("fn"))
    out = conf.withColumn("precision", p).withColumn("recall", r)
    return out.withColumn("f1", ratio_or_zero(2 * F.col("precision") * F.col("recall"),
                                              F.col("precision") + F.col("recall")))


def classification_report(conf: DataFrame) -> DataFrame:
    """Per model: per-class precision/recall/F1/support, accuracy, macro and weighted means."""
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    p1, r1 = ratio_or_zero("tp", F.col("tp") + F.col("fp")), ratio_or_zero("tp", s1)
    p0, r0 = ratio_or_zero("tn", F.col("tn") + F.col("fn")), ratio_or_zero("tn", s0)

    def f1(p, r):
        return ratio_or_zero(2 * p * r, p + r)

    base = conf.select("model", p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                       s0.cast("long").alias("s0"), s1.cast("long").alias("s1"), n.cast("long").alias("n"),
                       ((F.col("tp") + F.col("tn")) / n).alias("acc"))
    base = base.withColumn("f0", f1(F.col("p0"), F.col("r0"))).withColumn("f1c", f1(F.col("p1"), F.col("r1")))
    def wmean(a, b):
        return (a * F.col("s0") + b * F.col("s1")) / F.col("n")

    def row(name, p, r, f, sup):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        sup.cast("long").alias("support"))

    none = F.lit(None)
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1c"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1c")) / 2, F.col("n")),
        row("weighted avg", wmean(F.col("p0"), F.col("p1")), wmean(F.col("r0"), F.col("r1")),
            wmean(F.col("f0"), F.col("f1c")), F.col("n")),
    )
    return base.select("model", F.inline(rows))


def ranking_metrics(scored: DataFrame, model: str = "model", score: str = "score",
                    label: str = "label") -> DataFrame:
    """n, positives, base rate, ROC-AUC (ties count half) and step-wise average precision.

    Rows are first reduced to one row per (model, distinct score); running
    sums over that, in descending score order, use the range-partitioned
    scan, so a model with many distinct scores is not one task.
    """
    per_score = scored.groupBy(F.col(model).alias("model"), F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("neg"))
    cum = running_totals(per_score, ["model"], [F.col("score").desc()], ["pos", "neg"], rank_col="_r")
    # From the stored running sums, as doubles: pairs of a positive and a negative can exceed 64 bits.
    tot = cum.groupBy("model").agg(F.max("cum_pos").alias("P"), F.max("cum_neg").alias("N"))
    j = cum.join(F.broadcast(tot), "model")
    neg_below = F.col("N") - F.col("cum_neg")
    g = j.groupBy("model").agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.col("pos") * (neg_below + F.col("neg") * 0.5)).alias("auc_num"),
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("ap_num"))
    n = (F.col("P") + F.col("N")).cast("long")
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("auc_num") / F.col("P") / F.col("N"))
    ap = F.when(F.col("P") > 0, F.col("ap_num") / F.col("P"))
    return g.select("model", n.alias("n"), F.col("P").cast("long").alias("positives"),
                    (F.col("P") / n).alias("base_rate"), auc.alias("roc_auc"),
                    ap.alias("average_precision"))
