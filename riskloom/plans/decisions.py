"""Decision analysis over the deployed models' score log (``model_scores``).

The scored set of a subject kind keeps, per (subject, model), the latest score
(ties to the larger score_id), drops failed (null) scores and attaches the
subject's true label. Fraud jobs score ledger transactions; credit jobs score
borrowers. Flagged always means score strictly above the threshold.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scalars import as_money
from riskloom.operators import evaluation as ev
from riskloom.operators.ranking import capture_at_budget, gains_at, gains_curve, gains_rows, running_totals
from riskloom.plans.fraud import transactions
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_table

FRAUD_SWEEP_GRIDS = {"forest": [0.05, 0.1, 0.2, 0.3, 0.5], "boosted": [0.5, 0.8, 0.95, 0.99]}
FRAUD_MONEY_GRIDS = {"forest": ev.decimal_grid("0.02", "0.50", "0.02"),
                     "boosted": ev.decimal_grid("0.50", "0.98", "0.02")}
FRAUD_F1_GRID = ev.decimal_grid("0.05", "0.95", "0.05")
FRAUD_FOREST_THRESHOLD = 0.1
CREDIT_SWEEP_GRIDS = {"forest": [0.1, 0.2, 0.3, 0.5],
                      "boosted": [0.2, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]}
CREDIT_F1_GRID = ev.decimal_grid("0.05", "0.98", "0.01")
CREDIT_FOREST_THRESHOLD = 0.2
REVIEW_BUDGET = 0.09
MODELS = ("forest", "boosted")


def fraud_scored(spark, folder) -> DataFrame:
    """(subject_id, model, score, label, amount) for scored ledger transactions."""
    txns = transactions(spark, folder, "isFraud", "amount")
    return ev.scored_set(read_table(spark, folder, "model_scores"), "txn", txns, "txn_id", "isFraud",
                         extra=["amount"])


def credit_scored(spark, folder) -> DataFrame:
    """(subject_id, model, score, label) for scored borrowers."""
    b = read_table(spark, folder, "borrowers").select("borrower_id", "serious_dlqin2yrs")
    return ev.scored_set(read_table(spark, folder, "model_scores"), "borrower", b, "borrower_id",
                         "serious_dlqin2yrs")


def _grid_for_all(spark, folder, kind: str, grid) -> dict:
    """The same grid for every model in the log of this kind of subject."""
    log = read_table(spark, folder, "model_scores").filter(F.col("subject_kind") == kind)
    return {r.model: grid for r in log.select("model").distinct().collect()} or {m: grid for m in MODELS}


# ---------------------------------------------------------------- fraud

def fraud_threshold_sweep(spark, folder):
    """Confusion counts and rates of each fraud model over its own threshold grid."""
    return ev.threshold_sweep(fraud_scored(spark, folder), FRAUD_SWEEP_GRIDS)


def fraud_best_f1_threshold(spark, folder):
    """Best-F1 threshold of each fraud model on the 19-point grid (lowest on a tie)."""
    s = ev.threshold_sweep(fraud_scored(spark, folder), _grid_for_all(spark, folder, "txn", FRAUD_F1_GRID))
    return ev.best_f1(s).select("model", "threshold", "f1", "precision", "recall")


def fraud_money_sweep(spark, folder):
    """Money lost, share saved, flags and recall of each fraud model over its 25-point grid."""
    return ev.money_sweep(fraud_scored(spark, folder), FRAUD_MONEY_GRIDS)


def operating_points(sweep: DataFrame) -> DataFrame:
    """Two operating-point rules over a money sweep: most saved within a 0.5% review
    budget, and fewest flags reaching 80% saved."""
    a = ev.pick_operating_point(sweep, "max_saved_within_budget", F.col("flagged_pct") <= 0.005,
                                F.struct(F.col("saved_pct"), -F.col("flagged"), -F.col("thr")))
    b = ev.pick_operating_point(sweep, "min_flagged_for_target", F.col("saved_pct") >= 0.80,
                                F.struct(-F.col("flagged"), F.col("saved_pct"), -F.col("thr")))
    return a.unionByName(b)


def fraud_operating_point(spark, folder):
    """Each fraud model's operating points under the two review rules."""
    return operating_points(fraud_money_sweep(spark, folder))


def fraud_ranking_metrics(spark, folder):
    """ROC-AUC and step-wise average precision of each fraud model, with the base rate."""
    return ev.ranking_metrics(fraud_scored(spark, folder))


def fraud_capture_at_budget(spark, folder):
    """Share of frauds caught when only the top 2% of scored transactions are reviewed."""
    return capture_at_budget(fraud_scored(spark, folder), [0.02])


def gains_points(scored: DataFrame, points: int = 200, diagonal: int = 50) -> DataFrame:
    """Gains sampled at ``points`` zero-based ranks floor(j (n-1)/(points-1)), plus a
    no-model diagonal of ``diagonal`` points."""
    got = gains_at(gains_rows(scored), "point", F.sequence(F.lit(0), F.lit(points - 1)),
                   F.floor(F.col("point") * (F.col("n") - 1) / (points - 1)) + 1)
    curve = got.select("model", F.col("point").cast("int"), (F.col("rank") / F.col("n")).alias("population_pct"),
                       F.try_divide(F.col("cum_pos").cast("double"), F.col("positives")).alias("gain_pct"))
    diag = scored.sparkSession.range(diagonal).select(
        F.lit("Random (no model)").alias("model"), F.col("id").cast("int").alias("point"),
        (F.col("id") / (diagonal - 1)).alias("population_pct"), (F.col("id") / (diagonal - 1)).alias("gain_pct"))
    return curve.unionByName(diag)


def fraud_gains_points(spark, folder):
    """Gains curve of each fraud model at 200 ranks, plus the 50-point diagonal."""
    return gains_points(fraud_scored(spark, folder))


def _fraud_chosen_thresholds(spark, scored: DataFrame) -> DataFrame:
    best = ev.best_f1(ev.threshold_sweep(scored, {"boosted": FRAUD_F1_GRID})).select("model", "threshold")
    forest = spark.createDataFrame([("forest", FRAUD_FOREST_THRESHOLD)], "model string, threshold double")
    return forest.unionByName(best)


def fraud_confusion_matrix(spark, folder):
    """Confusion matrix of the forest at 0.1 and the boosted model at its best-F1 threshold."""
    scored = fraud_scored(spark, folder)
    return ev.confusion_at(scored, _fraud_chosen_thresholds(spark, scored)) \
        .select("model", "threshold", "tn", "fp", "fn", "tp")


def fraud_classification_report(spark, folder):
    """Per-class precision, recall, F1 and support at the chosen thresholds."""
    scored = fraud_scored(spark, folder)
    return ev.classification_report(ev.confusion_at(scored, _fraud_chosen_thresholds(spark, scored)))


# ---------------------------------------------------------------- credit

def credit_threshold_sweep(spark, folder):
    """Confusion counts and rates of each credit model over its own threshold grid."""
    return ev.threshold_sweep(credit_scored(spark, folder), CREDIT_SWEEP_GRIDS)


def credit_best_f1_threshold(spark, folder):
    """Best-F1 threshold of each credit model on the 94-point grid (lowest on a tie)."""
    s = ev.threshold_sweep(credit_scored(spark, folder), _grid_for_all(spark, folder, "borrower", CREDIT_F1_GRID))
    return ev.best_f1(s).select("model", "threshold", "f1", "precision", "recall", "flagged_share")


def credit_review_budget_point(spark, folder):
    """Highest-recall grid threshold within a 9% review budget, per credit model."""
    s = ev.threshold_sweep(credit_scored(spark, folder), _grid_for_all(spark, folder, "borrower", CREDIT_F1_GRID))
    s = s.select("model", "threshold", "recall", "precision", "flagged_share")
    return ev.pick_operating_point(s, "budget", F.col("flagged_share") <= REVIEW_BUDGET,
                                   F.struct(F.col("recall"), F.col("precision"), -F.col("threshold"))) \
        .drop("rule")


def credit_confusion_report(spark, folder):
    """Confusion counts and rates of each credit model at 0.5 and at its chosen threshold."""
    scored = credit_scored(spark, folder)
    best = ev.best_f1(ev.threshold_sweep(scored, {"boosted": CREDIT_F1_GRID})).select("model", "threshold")
    fixed = spark.createDataFrame([("forest", 0.5), ("forest", CREDIT_FOREST_THRESHOLD), ("boosted", 0.5)],
                                  "model string, threshold double")
    th = fixed.unionByName(best).distinct()
    return ev.with_rates(ev.confusion_at(scored, th)).select(
        "model", "threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f1")


def credit_gains_curve(spark, folder):
    """Full cumulative gains curve of each credit model, one row per rank."""
    g = gains_curve(credit_scored(spark, folder))
    return g.select("model", "rank", F.col("id").alias("borrower_id"), "population_pct", "gain_pct")


def credit_capture_at_budget(spark, folder):
    """Share of defaulters caught when only the riskiest 2% or 10% are reviewed."""
    return capture_at_budget(credit_scored(spark, folder), [0.02, 0.10])


def credit_model_comparison(spark, folder):
    """ROC-AUC and average precision of each credit model, plus a no-skill row."""
    m = ev.ranking_metrics(credit_scored(spark, folder)).select(
        "model", "n", "positives", "roc_auc", "average_precision")
    b = read_table(spark, folder, "borrowers").agg(
        F.count(F.lit(1)).alias("n"), F.sum("serious_dlqin2yrs").cast("long").alias("positives"))
    ns = b.select(F.lit("no_skill").alias("model"), "n", "positives", F.lit(0.5).alias("roc_auc"),
                  (F.col("positives") / F.col("n")).alias("average_precision"))
    return m.unionByName(ns)


# ---------------------------------------------------------------- reference SQL

def _scored_sql(kind: str) -> str:
    if kind == "txn":
        subj = ("(SELECT DISTINCT txn_id AS subject_id, isFraud AS label, amount FROM mobile_txns)")
    else:
        subj = "(SELECT borrower_id AS subject_id, serious_dlqin2yrs AS label FROM borrowers)"
    return f"""sc AS (
  SELECT c.subject_id, c.model, c.score, s.* EXCLUDE (subject_id)
  FROM (SELECT subject_id, model, score FROM model_scores WHERE subject_kind = '{kind}'
        QUALIFY row_number() OVER (PARTITION BY subject_id, model ORDER BY scored_at DESC, score_id DESC) = 1) c
  JOIN {subj} s ON s.subject_id = c.subject_id
  WHERE c.score IS NOT NULL)"""


def _grid_values(grids: dict) -> str:
    return ", ".join(f"('{m}', {t!r}::DOUBLE)" for m, ts in grids.items() for t in ts)


def _sweep_sql(kind: str, grids: dict) -> str:
    return f"""WITH {_scored_sql(kind)},
g(model, threshold) AS (VALUES {_grid_values(grids)}),
c AS (SELECT g.model, g.threshold,
        COUNT(*) FILTER (WHERE score <= threshold AND label = 0)::BIGINT AS tn,
        COUNT(*) FILTER (WHERE score > threshold AND label = 0)::BIGINT AS fp,
        COUNT(*) FILTER (WHERE score <= threshold AND label = 1)::BIGINT AS fn,
        COUNT(*) FILTER (WHERE score > threshold AND label = 1)::BIGINT AS tp
      FROM g JOIN sc ON sc.model = g.model GROUP BY g.model, g.threshold),
r AS (SELECT *, COALESCE(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS precision,
             COALESCE(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS recall,
             (tp + fp)::DOUBLE / (tn + fp + fn + tp) AS flagged_share FROM c)
SELECT model, threshold, tn, fp, fn, tp, precision, recall,
       COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1, flagged_share
FROM r"""


FRAUD_THRESHOLD_SWEEP_SQL = _sweep_sql("txn", FRAUD_SWEEP_GRIDS)
CREDIT_THRESHOLD_SWEEP_SQL = _sweep_sql("borrower", CREDIT_SWEEP_GRIDS)

FRAUD_BEST_F1_THRESHOLD_SQL = f"""WITH s AS ({_sweep_sql("txn", {m: FRAUD_F1_GRID for m in MODELS})})
SELECT model, threshold, f1, precision, recall FROM s
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold ASC) = 1"""

CREDIT_BEST_F1_THRESHOLD_SQL = f"""WITH s AS ({_sweep_sql("borrower", {m: CREDIT_F1_GRID for m in MODELS})})
SELECT model, threshold, f1, precision, recall, flagged_share FROM s
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold ASC) = 1"""

CREDIT_REVIEW_BUDGET_POINT_SQL = f"""WITH s AS ({_sweep_sql("borrower", {m: CREDIT_F1_GRID for m in MODELS})}),
m AS (SELECT DISTINCT model FROM s),
b AS (SELECT model, threshold, recall, precision, flagged_share FROM s WHERE flagged_share <= 0.09
      QUALIFY row_number() OVER (PARTITION BY model ORDER BY recall DESC, precision DESC, threshold ASC) = 1)
SELECT m.model, b.threshold, b.recall, b.precision, b.flagged_share FROM m LEFT JOIN b USING (model)"""

FRAUD_MONEY_SWEEP_SQL = f"""WITH {_scored_sql("txn")},
g(model, thr) AS (VALUES {_grid_values(FRAUD_MONEY_GRIDS)}),
c AS (SELECT g.model, g.thr, COUNT(*) AS n,
        SUM(amount::DECIMAL(18,2)) FILTER (WHERE label = 1) AS pos_money,
        SUM(amount::DECIMAL(18,2)) FILTER (WHERE label = 1 AND score <= thr) AS lost,
        COUNT(*) FILTER (WHERE score > thr) AS flagged,
        COUNT(*) FILTER (WHERE label = 1) AS positives,
        COUNT(*) FILTER (WHERE label = 1 AND score > thr) AS tp
      FROM g JOIN sc ON sc.model = g.model GROUP BY g.model, g.thr)
SELECT model, thr, COALESCE(lost, 0)::DOUBLE AS money_lost,
       1 - COALESCE(lost, 0)::DOUBLE / NULLIF(pos_money, 0)::DOUBLE AS saved_pct,
       flagged::BIGINT AS flagged, flagged::DOUBLE / n AS flagged_pct,
       tp::DOUBLE / NULLIF(positives, 0) AS recall
FROM c"""


def _ranking_sql(kind: str) -> str:
    return f"""WITH {_scored_sql(kind)},
d AS (SELECT model, score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label <> 1) AS neg
      FROM sc GROUP BY model, score),
w AS (SELECT *, SUM(pos) OVER (PARTITION BY model ORDER BY score DESC) AS cp,
             SUM(neg) OVER (PARTITION BY model ORDER BY score DESC) AS cn,
             SUM(pos) OVER (PARTITION BY model) AS P, SUM(neg) OVER (PARTITION BY model) AS N FROM d)
SELECT model, (MAX(P) + MAX(N))::BIGINT AS n, MAX(P)::BIGINT AS positives,
       MAX(P)::DOUBLE / (MAX(P) + MAX(N)) AS base_rate,
       CASE WHEN MAX(P) > 0 AND MAX(N) > 0 THEN SUM(pos * ((N - cn) + 0.5 * neg))::DOUBLE / (MAX(P) * MAX(N)) END AS roc_auc,
       CASE WHEN MAX(P) > 0 THEN SUM(pos * cp::DOUBLE / (cp + cn)) / MAX(P) END AS average_precision
FROM w GROUP BY model"""


FRAUD_RANKING_METRICS_SQL = _ranking_sql("txn")

CREDIT_MODEL_COMPARISON_SQL = f"""WITH r AS ({_ranking_sql("borrower")})
SELECT model, n, positives, roc_auc, average_precision FROM r
UNION ALL
SELECT 'no_skill', COUNT(*)::BIGINT, SUM(serious_dlqin2yrs)::BIGINT, 0.5, SUM(serious_dlqin2yrs)::DOUBLE / COUNT(*)
FROM borrowers"""


def _capture_sql(kind: str, budgets) -> str:
    vals = ", ".join(f"({b!r}::DOUBLE)" for b in budgets)
    return f"""WITH {_scored_sql(kind)},
r AS (SELECT model, label, row_number() OVER (PARTITION BY model ORDER BY score DESC, subject_id ASC) AS rk,
             COUNT(*) OVER (PARTITION BY model) AS n, SUM(label) OVER (PARTITION BY model) AS P FROM sc),
b(budget) AS (VALUES {vals}),
k AS (SELECT DISTINCT model, n, P FROM r),
c AS (SELECT k.model, b.budget, CEIL(b.budget * k.n)::BIGINT AS reviewed, k.P,
             COUNT(*) FILTER (WHERE r.label = 1 AND r.rk <= CEIL(b.budget * k.n))::BIGINT AS captured
      FROM k CROSS JOIN b JOIN r ON r.model = k.model GROUP BY k.model, b.budget, k.n, k.P)
SELECT model, budget, reviewed, captured, captured::DOUBLE / NULLIF(P, 0) AS capture_rate,
       captured::DOUBLE / NULLIF(P, 0) / budget AS lift
FROM c"""


FRAUD_CAPTURE_AT_BUDGET_SQL = _capture_sql("txn", [0.02])
CREDIT_CAPTURE_AT_BUDGET_SQL = _capture_sql("borrower", [0.02, 0.1])

CREDIT_GAINS_CURVE_SQL = f"""WITH {_scored_sql("borrower")},
r AS (SELECT model, subject_id,
        row_number() OVER (PARTITION BY model ORDER BY score DESC, subject_id ASC) AS rk,
        COUNT(*) OVER (PARTITION BY model) AS n,
        SUM(label) OVER (PARTITION BY model ORDER BY score DESC, subject_id ASC ROWS UNBOUNDED PRECEDING) AS cp,
        SUM(label) OVER (PARTITION BY model) AS P FROM sc)
SELECT model, rk::BIGINT AS rank, subject_id AS borrower_id, rk::DOUBLE / n AS population_pct,
       cp::DOUBLE / NULLIF(P, 0) AS gain_pct
FROM r"""

FRAUD_GAINS_POINTS_SQL = f"""WITH {_scored_sql("txn")},
r AS (SELECT model, row_number() OVER (PARTITION BY model ORDER BY score DESC, subject_id ASC) AS rk,
        COUNT(*) OVER (PARTITION BY model) AS n,
        SUM(label) OVER (PARTITION BY model ORDER BY score DESC, subject_id ASC ROWS UNBOUNDED PRECEDING) AS cp,
        SUM(label) OVER (PARTITION BY model) AS P FROM sc),
k AS (SELECT DISTINCT model, n FROM r),
p AS (SELECT k.model, j.point, FLOOR(j.point * (k.n - 1) / 199) + 1 AS rk
      FROM k, (SELECT range AS point FROM range(200)) j)
SELECT p.model, p.point::INT AS point, p.rk::DOUBLE / r.n AS population_pct, r.cp::DOUBLE / NULLIF(r.P, 0) AS gain_pct
FROM p JOIN r ON r.model = p.model AND r.rk = p.rk
UNION ALL
SELECT 'Random (no model)', range::INT, range / 49.0, range / 49.0 FROM range(50)"""


def credit_gains_points(spark, folder):
    """Gains curve of each credit model at 200 ranks plus the 50-point diagonal,
    the credit counterpart of the fraud dashboard's gains file."""
    return gains_points(credit_scored(spark, folder))


CREDIT_GAINS_POINTS_SQL = FRAUD_GAINS_POINTS_SQL.replace(_scored_sql("txn"), _scored_sql("borrower"))


def _confusion_sql(kind: str, thresholds_sql: str) -> str:
    return f"""WITH {_scored_sql(kind)},
th(model, threshold) AS ({thresholds_sql})
SELECT th.model, th.threshold,
       COUNT(*) FILTER (WHERE score <= threshold AND label = 0)::BIGINT AS tn,
       COUNT(*) FILTER (WHERE score > threshold AND label = 0)::BIGINT AS fp,
       COUNT(*) FILTER (WHERE score <= threshold AND label = 1)::BIGINT AS fn,
       COUNT(*) FILTER (WHERE score > threshold AND label = 1)::BIGINT AS tp
FROM th JOIN sc ON sc.model = th.model GROUP BY th.model, th.threshold"""


_FRAUD_CHOSEN_SQL = f"""SELECT 'forest', 0.1::DOUBLE UNION ALL
SELECT model, threshold FROM ({FRAUD_BEST_F1_THRESHOLD_SQL}) WHERE model = 'boosted'"""

FRAUD_CONFUSION_MATRIX_SQL = _confusion_sql("txn", _FRAUD_CHOSEN_SQL)

FRAUD_CLASSIFICATION_REPORT_SQL = f"""WITH c AS ({FRAUD_CONFUSION_MATRIX_SQL}),
r AS (SELECT model,
        COALESCE(tn::DOUBLE / NULLIF(tn + fn, 0), 0) AS p0, COALESCE(tn::DOUBLE / NULLIF(tn + fp, 0), 0) AS r0,
        COALESCE(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS p1, COALESCE(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS r1,
        (tn + fp)::BIGINT AS s0, (tp + fn)::BIGINT AS s1, (tn + fp + fn + tp)::BIGINT AS n,
        (tp + tn)::DOUBLE / (tn + fp + fn + tp) AS acc FROM c),
f AS (SELECT *, COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f0, COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1 FROM r)
SELECT model, '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f"""

CREDIT_CONFUSION_REPORT_SQL = f"""WITH c AS ({_confusion_sql("borrower", f'''SELECT 'forest', 0.5::DOUBLE UNION SELECT 'forest', 0.2
  UNION SELECT 'boosted', 0.5 UNION SELECT model, threshold FROM ({CREDIT_BEST_F1_THRESHOLD_SQL}) WHERE model = 'boosted' ''')}),
r AS (SELECT *, COALESCE(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS precision,
             COALESCE(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS recall FROM c)
SELECT model, threshold, tn, fp, fn, tp, precision, recall,
       COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1 FROM r"""

FRAUD_OPERATING_POINT_SQL = f"""WITH s AS ({FRAUD_MONEY_SWEEP_SQL}),
m AS (SELECT DISTINCT model FROM s),
a AS (SELECT * FROM s WHERE flagged_pct <= 0.005
      QUALIFY row_number() OVER (PARTITION BY model ORDER BY saved_pct DESC, flagged ASC, thr ASC) = 1),
b AS (SELECT * FROM s WHERE saved_pct >= 0.80
      QUALIFY row_number() OVER (PARTITION BY model ORDER BY flagged ASC, saved_pct DESC, thr ASC) = 1)
SELECT m.model, 'max_saved_within_budget' AS rule, a.thr, a.money_lost, a.saved_pct, a.flagged, a.flagged_pct, a.recall
FROM m LEFT JOIN a USING (model)
UNION ALL
SELECT m.model, 'min_flagged_for_target', b.thr, b.money_lost, b.saved_pct, b.flagged, b.flagged_pct, b.recall
FROM m LEFT JOIN b USING (model)"""


def calibration_bins(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Per model and score bin (bin 1 = the highest scores; rows ordered by score
    descending then id, bin = floor((rank - 1) x bins / n) + 1): rows, mean score,
    observed positive rate and the gap between them."""
    ranked = running_totals(scored.select("model", "subject_id", "score", "label"), ["model"],
                            [F.col("score").desc(), F.col("subject_id").asc()], rank_col="rank")
    sizes = ranked.groupBy("model").agg(F.count(F.lit(1)).alias("n"))
    b = ranked.join(F.broadcast(sizes), "model").withColumn(
        "bin", (F.floor((F.col("rank") - 1) * bins / F.col("n")) + 1).cast("int"))
    return b.groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("default_rate")) \
        .withColumn("gap", F.col("default_rate") - F.col("mean_score"))


def credit_calibration_bins(spark, folder):
    """Observed default rate against mean predicted score in score deciles of each credit
    model, a check of the scores before thresholds are trusted."""
    return calibration_bins(credit_scored(spark, folder))


CREDIT_CALIBRATION_BINS_SQL = f"""WITH {_scored_sql("borrower")},
r AS (SELECT model, score, label, row_number() OVER (PARTITION BY model ORDER BY score DESC, subject_id ASC) AS rk,
             COUNT(*) OVER (PARTITION BY model) AS n FROM sc)
SELECT model, (FLOOR((rk - 1) * 10 / n) + 1)::INT AS bin, COUNT(*)::BIGINT AS rows, AVG(score) AS mean_score,
       AVG(label::DOUBLE) AS default_rate, AVG(label::DOUBLE) - AVG(score) AS gap
FROM r GROUP BY 1, 2"""


def fraud_calibration_bins(spark, folder):
    """Observed fraud rate against mean predicted score in score deciles of each fraud model.
    Frauds are rare, so the top decile carries most of the signal."""
    return calibration_bins(fraud_scored(spark, folder)).withColumnRenamed("default_rate", "fraud_rate")


FRAUD_CALIBRATION_BINS_SQL = CREDIT_CALIBRATION_BINS_SQL.replace(
    _scored_sql("borrower"), _scored_sql("txn")).replace("AS default_rate", "AS fraud_rate")


def calibration_by_score(scored: DataFrame, width: float = 0.1) -> DataFrame:
    """Per model and fixed score band [k w, (k + 1) w) (a score of 1 joins the top band):
    rows, frauds, mean score and observed rate. Bands suit rare positives better
    than rank deciles, most of which hold no positive at all."""
    bands = int(round(1 / width))
    # Multiplying by the band count keeps decimal scores such as 0.3 in their own band,
    # where dividing by 0.1 would give 2.999...
    band = F.least(F.floor(F.col("score") * F.lit(bands)), F.lit(bands - 1)).cast("int")
    g = scored.groupBy("model", band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("positives"),
        F.avg("score").alias("mean_score"))
    return g.select("model", "band", (F.col("band") / bands).alias("lower"), ((F.col("band") + 1) / bands).alias("upper"),
                    "rows", "positives", "mean_score", (F.col("positives") / F.col("rows")).alias("observed_rate"))


def fraud_calibration_by_score(spark, folder):
    """Observed fraud rate in fixed score bands of width 0.1 for each fraud model."""
    return calibration_by_score(fraud_scored(spark, folder))


FRAUD_CALIBRATION_BY_SCORE_SQL = f"""WITH {_scored_sql("txn")},
b AS (SELECT model, score, label, LEAST(FLOOR(score * 10), 9)::INT AS band FROM sc)
SELECT model, band, band / 10 AS lower, (band + 1) / 10 AS upper, COUNT(*)::BIGINT AS rows,
       SUM(label)::BIGINT AS positives, AVG(score) AS mean_score, SUM(label)::DOUBLE / COUNT(*) AS observed_rate
FROM b GROUP BY model, band"""


# ---------------------------------------------------------------- review by money at risk

#: A score from 0 to 1 as an exact decimal; times money it fits 38 digits.
SCORE = "decimal(19,18)"
POLICY_BUDGETS = ("0.005", "0.02")


def review_policies(scored: DataFrame, budgets=POLICY_BUDGETS) -> DataFrame:
    """Fraud money that reviews of the first ceil(budget x n) rows save, per model and policy.

    Policy 'probability' ranks by score, 'expected_loss' by score x amount (null amounts
    as 0); ties go to the higher score, then to the smaller subject_id.
    """
    score, money = F.col("score").cast(SCORE), as_money("amount")
    keys = F.array(F.struct(F.lit("probability").alias("policy"), score.cast("decimal(38,20)").alias("_key")),
                   F.struct(F.lit("expected_loss").alias("policy"), (score * F.coalesce(money, F.lit(0).cast("decimal(18,2)"))).cast("decimal(38,20)").alias("_key")))
    rows = scored.select("model", "subject_id", "score", "label", money.alias("money"), F.inline(keys))
    ranked = running_totals(rows, ["model", "policy"], [F.col("_key").desc(), F.col("score").desc(), F.col("subject_id").asc()])
    fraud_money = F.when(F.col("label") == 1, F.col("money"))
    sizes = ranked.groupBy("model", "policy").agg(F.count(F.lit(1)).alias("n"), F.sum(fraud_money).alias("all_money"))
    sizes = sizes.select("*", F.explode(F.array(*[F.lit(Decimal(b)).cast("decimal(9,6)") for b in budgets])).alias("budget")) \
        .withColumn("reviewed", F.ceil(F.col("budget") * F.col("n")).cast("long"))
    first = ranked.join(F.broadcast(sizes), ["model", "policy"]).filter(F.col("rank") <= F.col("reviewed"))
    out = first.groupBy("model", "policy", "budget", "reviewed", "all_money").agg(
        F.count_if(F.col("label") == 1).cast("long").alias("frauds_caught"),
        F.coalesce(F.sum(fraud_money).cast("double"), F.lit(0.0)).alias("money_saved"))
    return out.select("model", "policy", F.col("budget").cast("double"), "reviewed", "frauds_caught", "money_saved",
                      F.try_divide("money_saved", F.col("all_money").cast("double")).alias("saved_pct"))


def fraud_review_policy(spark, folder):
    """What a fixed review budget saves when transactions are ranked by expected loss
    instead of fraud probability."""
    return review_policies(fraud_scored(spark, folder))


FRAUD_REVIEW_POLICY_SQL = f"""WITH {_scored_sql("txn")},
k AS (SELECT *, 'probability' AS policy, score::DECIMAL(19,18)::DECIMAL(38,20) AS key FROM sc
      UNION ALL SELECT *, 'expected_loss', score::DECIMAL(19,18) * COALESCE(amount, 0)::DECIMAL(18,2) FROM sc),
r AS (SELECT *, row_number() OVER (PARTITION BY model, policy ORDER BY key DESC, score DESC, subject_id) AS rk,
             COUNT(*) OVER (PARTITION BY model, policy) AS n,
             SUM(amount::DECIMAL(18,2)) FILTER (WHERE label = 1) OVER (PARTITION BY model, policy) AS all_money FROM k),
b(budget) AS (VALUES (0.005), (0.02))
SELECT model, policy, budget::DOUBLE AS budget, COUNT(*)::BIGINT AS reviewed,
       COUNT(*) FILTER (WHERE label = 1)::BIGINT AS frauds_caught,
       COALESCE(SUM(amount::DECIMAL(18,2)) FILTER (WHERE label = 1), 0)::DOUBLE AS money_saved,
       COALESCE(SUM(amount::DECIMAL(18,2)) FILTER (WHERE label = 1), 0)::DOUBLE / NULLIF(MAX(all_money), 0)::DOUBLE AS saved_pct
FROM r JOIN b ON rk <= CEIL(budget * n) GROUP BY model, policy, budget"""


def expected_loss_queue(scores: DataFrame, lines: DataFrame, budget: str = "0.09") -> DataFrame:
    """Per model, all borrowers with a current score by score x owed balance, highest first.

    Null and negative balances count as 0, and so does having no line. The first
    ceil(budget x n) of each model's n borrowers are marked as reviewed.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    owed = lines.groupBy("borrower_id").agg(
        F.sum(F.greatest(F.coalesce(as_money("balance"), zero), zero)).cast("decimal(18,2)").alias("exposure"))
    current = ev.latest_scores(scores, "borrower").filter(F.col("score").isNotNull()).select(
        "model", F.col("subject_id").alias("borrower_id"), "score")
    rows = current.join(owed, "borrower_id", "left").withColumn("exposure", F.coalesce("exposure", zero))
    rows = rows.withColumn("loss", F.col("score").cast(SCORE) * F.col("exposure"))
    ranked = running_totals(rows, ["model"], [F.col("loss").desc(), F.col("score").desc(), F.col("borrower_id").asc()],
                            rank_col="review_rank")
    cuts = ranked.groupBy("model").agg(F.ceil(F.count(F.lit(1)) * F.lit(Decimal(budget))).alias("cut"))
    return ranked.join(F.broadcast(cuts), "model").select(
        "model", "borrower_id", "score", F.col("exposure").cast("double"), F.col("loss").cast("double").alias("expected_loss"),
        "review_rank", (F.col("review_rank") <= F.col("cut")).alias("reviewed"))


def credit_expected_loss_queue(spark, folder):
    """Review queue of borrowers by expected loss, written as a table; 9% are marked for review."""
    queue = expected_loss_queue(read_table(spark, folder, "model_scores"), read_table(spark, folder, "credit_lines"))
    return write_table(queue, "review_queue")


CREDIT_EXPECTED_LOSS_QUEUE_SQL = """WITH c AS (
  SELECT subject_id AS borrower_id, model, score FROM (
    SELECT * FROM model_scores WHERE subject_kind = 'borrower'
    QUALIFY row_number() OVER (PARTITION BY subject_id, model ORDER BY scored_at DESC, score_id DESC) = 1)
  WHERE score IS NOT NULL),
e AS (SELECT borrower_id, SUM(CASE WHEN balance > 0 THEN balance::DECIMAL(18,2) ELSE 0 END)::DECIMAL(18,2) AS exposure
      FROM credit_lines GROUP BY borrower_id),
l AS (SELECT model, borrower_id, score, COALESCE(exposure, 0)::DECIMAL(18,2) AS exposure FROM c LEFT JOIN e USING (borrower_id)),
r AS (SELECT *, score::DECIMAL(19,18) * exposure AS loss FROM l)
SELECT model, borrower_id, score, exposure::DOUBLE AS exposure, loss::DOUBLE AS expected_loss,
       row_number() OVER w AS review_rank, row_number() OVER w <= CEIL(0.09 * COUNT(*) OVER (PARTITION BY model)) AS reviewed
FROM r WINDOW w AS (PARTITION BY model ORDER BY loss DESC, score DESC, borrower_id)"""


# ---------------------------------------------------------------- drift

WEEK_STEPS, BANDS, LEAST_SHARE = 168, 10, 0.0001


def score_drift(scored: DataFrame) -> DataFrame:
    """Population stability index of each model's weekly scores against its first week's.

    Scores are counted in ten bands of width 0.1, on exact decimals; band shares below
    0.0001 are raised to it. Models without scores in week 1 have no index.
    """
    week = (F.floor((F.col("step") - 1) / WEEK_STEPS) + 1).cast("int")
    band = F.least(F.floor(F.col("score").cast(SCORE) * BANDS).cast("int"), F.lit(BANDS - 1))
    shares = F.array(*[F.greatest(F.count_if(F.col("band") == i) / F.count(F.lit(1)), F.lit(LEAST_SHARE)) for i in range(BANDS)])
    weeks = scored.select("model", "score", week.alias("week"), band.alias("band")).groupBy("model", "week").agg(
        F.count(F.lit(1)).alias("scored"), F.avg("score").alias("mean_score"), shares.alias("p"))
    first = weeks.filter("week = 1").select("model", F.col("p").alias("q"))
    terms = F.zip_with("p", "q", lambda p, q: (p - q) * F.log(p / q))
    return weeks.join(first, "model", "left").select(
        "model", "week", "scored", "mean_score", F.aggregate(terms, F.lit(0.0), lambda total, x: total + x).alias("psi"))


def fraud_score_drift(spark, folder):
    """How far each week's fraud scores have moved from the first week's, per model."""
    txns = transactions(spark, folder, "isFraud", "step")
    return score_drift(ev.scored_set(read_table(spark, folder, "model_scores"), "txn", txns, "txn_id", "isFraud", extra=["step"]))


FRAUD_SCORE_DRIFT_SQL = f"""WITH {_scored_sql("txn").replace("isFraud AS label, amount", "isFraud AS label, step")},
b AS (SELECT model, (step - 1) // 168 + 1 AS week, LEAST(FLOOR(score::DECIMAL(19,18) * 10), 9)::INT AS band, score FROM sc),
w AS (SELECT model, week, COUNT(*) AS n, AVG(score) AS mean_score FROM b GROUP BY model, week),
s AS (SELECT w.model, w.week, i.band, GREATEST(COUNT(b.score) / MAX(w.n)::DOUBLE, 0.0001) AS p
      FROM w CROSS JOIN (SELECT range AS band FROM range(10)) i
      LEFT JOIN b ON b.model = w.model AND b.week = w.week AND b.band = i.band GROUP BY w.model, w.week, i.band),
d AS (SELECT s.model, s.week, SUM((s.p - f.p) * LN(s.p / f.p)) AS psi
      FROM s LEFT JOIN s f ON f.model = s.model AND f.week = 1 AND f.band = s.band GROUP BY s.model, s.week)
SELECT model, week::INT AS week, n::BIGINT AS scored, mean_score, psi FROM w JOIN d USING (model, week)"""
