"""Credit-default jobs over the borrower file (``borrowers``): profiling, tests
of whether outliers carry signal, cleaning that drops no rows, and the split.

Column names are kept exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import profiling
from riskloom.operators.quantiles import exact_percentiles
from riskloom.operators.scorecard import scorecard
from riskloom.operators.splitting import class_weights, split_summary, stratified_split
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_table

LABEL = "serious_dlqin2yrs"
UTIL = "revolving_utilization_of_unsecured_lines"
LATE_30 = "number_of_time_30_59_days_past_due_not_worse"
LATE_60 = "number_of_time_60_89_days_past_due_not_worse"
LATE_90 = "number_of_times_90_days_late"
PAST_DUE = [LATE_30, LATE_90, LATE_60]
SENTINEL_CODES = [96, 98]
COLUMNS = [LABEL, UTIL, "age", LATE_30, "debt_ratio", "monthly_income",
           "number_of_open_credit_lines_and_loans", LATE_90, "number_real_estate_loans_or_lines",
           LATE_60, "number_of_dependents"]
PREDICTORS = [c for c in COLUMNS if c != LABEL]
# Outlier cutoffs per column, used by the anomaly, outlier-signal and box-plot jobs.
CUTOFFS = {UTIL: 4, LATE_30: 24, "debt_ratio": 2, "monthly_income": 20000, LATE_90: 10,
           "number_real_estate_loans_or_lines": 10, LATE_60: 15}
# Upper tails examined for where extreme values stop carrying signal.
TAIL_THRESHOLDS = {UTIL: [1, 2, 5, 13, 100, 1000], "debt_ratio": [1, 100, 1000]}
# Utilisation bands, each open below and closed above.
UTIL_BANDS = [("(0,1]", 0, 1), ("(1,2]", 1, 2), ("(2,5]", 2, 5), ("(5,13]", 5, 13), ("(13,+)", 13, 1e9)]
UTIL_CAP = 13
DEBT_RATIO_CAP = 3
MEDIAN_FILLED = ["monthly_income", "debt_ratio", "age"]


def borrowers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "borrowers")


def credit_table_info(spark, folder):
    """Profile of the borrower table: types, filled and missing counts."""
    return profiling.table_info(borrowers(spark, folder))


def credit_describe(spark, folder):
    """Count, mean, std, min, exact quartiles and max of every borrower column."""
    return profiling.describe(borrowers(spark, folder), COLUMNS)


def credit_describe_approx(spark, folder):
    """As ``credit_describe`` with one-pass approximate quartiles for cluster scale."""
    return profiling.describe(borrowers(spark, folder), COLUMNS, approx=True)


def credit_group_means(spark, folder):
    """Mean of every predictor for defaulters and non-defaulters."""
    return profiling.group_means(borrowers(spark, folder), PREDICTORS, LABEL) \
        .select("label", "column_name", "n", "mean")


def credit_correlation_matrix(spark, folder):
    """Pairwise Pearson correlation of all borrower columns, label included."""
    return profiling.correlation_matrix(borrowers(spark, folder), COLUMNS)


def credit_histograms(spark, folder):
    """500-bin equal-width histograms of every borrower column."""
    return profiling.histogram(profiling.long_values(borrowers(spark, folder), COLUMNS), ["column_name"], 500)


def credit_box_stats(spark, folder):
    """Box-plot statistics by label for the columns with outlier cutoffs."""
    return profiling.box_stats(borrowers(spark, folder), list(CUTOFFS), LABEL)


def duplicate_borrower_rows(spark, folder):
    """Complete borrower records that repeat in every column except the id."""
    return profiling.duplicate_rows(borrowers(spark, folder), COLUMNS)


def income_debt_crosstab(spark, folder):
    """Shares of 'no income' within 'debt ratio above 1' and its complement."""
    b = borrowers(spark, folder)
    no_income = F.col("monthly_income").isNull() | (F.col("monthly_income") == 0)
    return profiling.crosstab_share(b, F.col("debt_ratio") > 1, no_income, "debt_ratio_above_1", "no_income")


def credit_anomaly_share(spark, folder):
    """Count and share of values at or above each cutoff, and statistics of the rest."""
    b = borrowers(spark, folder)
    longv = profiling.long_values(b, list(CUTOFFS))
    cut = F.create_map(*[x for c, v in CUTOFFS.items() for x in (F.lit(c), F.lit(float(v)))])
    longv = longv.withColumn("cutoff", cut[F.col("column_name")])
    rest_v = F.when(F.col("value") < F.col("cutoff"), F.col("value"))
    stats = longv.groupBy("column_name", "cutoff").agg(
        F.count("value").alias("non_null"),
        F.count_if(F.col("value") >= F.col("cutoff")).cast("long").alias("anomalies"),
        F.count(rest_v).alias("rest_count"), F.avg(rest_v).alias("rest_mean"),
        F.when(F.count(rest_v) >= 2, F.stddev_samp(rest_v)).alias("rest_std"),
        F.min(rest_v).alias("rest_min"), F.max(rest_v).alias("rest_max"))
    med = exact_percentiles(longv.filter(F.col("value") < F.col("cutoff")), ["column_name"], "value",
                            {"rest_median": 0.5})
    return stats.join(med, "column_name", "left").select(
        "column_name", "cutoff", "non_null", "anomalies",
        F.try_divide(F.col("anomalies").cast("double"), F.col("non_null")).alias("anomaly_share"),
        "rest_count", "rest_mean", "rest_std", "rest_min", "rest_median", "rest_max")


def credit_outlier_signal(spark, folder):
    """Default rate above and within each cutoff, and the outliers' lift over the base rate."""
    b = borrowers(spark, folder)
    lab = F.col(LABEL)
    aggs = [F.avg(lab).alias("_base")]
    rows = []
    for i, (c, cutoff) in enumerate(CUTOFFS.items()):
        v = F.col(c)
        aggs += [F.count_if(v > cutoff).cast("long").alias(f"n{i}"),
                 F.avg(F.when(v <= cutoff, lab)).alias(f"in{i}"),
                 F.avg(F.when(v > cutoff, lab)).alias(f"out{i}")]
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(float(cutoff)).alias("cutoff"),
                             F.col(f"n{i}").alias("n_outliers"), F.col(f"in{i}").alias("rate_inside"),
                             F.col(f"out{i}").alias("rate_outliers"),
                             F.try_divide(F.col(f"out{i}"), F.col("_base")).alias("lift")))
    return b.agg(*aggs).select(F.inline(F.array(*rows)))


def credit_tail_lift(spark, folder):
    """Default rate and lift in overlapping upper tails of utilisation and debt ratio."""
    b = borrowers(spark, folder)
    lab = F.col(LABEL)
    aggs = [F.avg(lab).alias("_base")]
    rows = []
    i = 0
    for c, ths in TAIL_THRESHOLDS.items():
        for t in ths:
            aggs += [F.count_if(F.col(c) > t).cast("long").alias(f"n{i}"),
                     F.avg(F.when(F.col(c) > t, lab)).alias(f"r{i}")]
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(float(t)).alias("threshold"),
                                 F.col(f"n{i}").alias("rows"), F.col(f"r{i}").alias("default_rate"),
                                 F.try_divide(F.col(f"r{i}"), F.col("_base")).alias("lift")))
            i += 1
    return b.agg(*aggs).select(F.inline(F.array(*rows)))


def utilization_band_rate(spark, folder):
    """Default rate in utilisation bands open below and closed above; all bands shown."""
    b = borrowers(spark, folder)
    lab, u = F.col(LABEL), F.col(UTIL)
    aggs = [F.avg(lab).alias("_base")]
    rows = []
    for i, (name, lo, hi) in enumerate(UTIL_BANDS):
        inside = (u > lo) & (u <= hi)
        aggs += [F.count_if(inside).cast("long").alias(f"n{i}"), F.avg(F.when(inside, lab)).alias(f"r{i}")]
        rows.append(F.struct(F.lit(name).alias("band"), F.col(f"n{i}").alias("rows"),
                             F.col(f"r{i}").alias("default_rate"),
                             F.try_divide(F.col(f"r{i}"), F.col("_base")).alias("lift")))
    return b.agg(*aggs).select(F.inline(F.array(*rows)))


def quality_flags() -> dict:
    return {"late_sentinel": F.col(LATE_90).isin(SENTINEL_CODES),
            "income_missing": F.col("monthly_income").isNull(),
            "dependents_missing": F.col("number_of_dependents").isNull()}


def credit_flag_signal(spark, folder):
    """Default rate with and without each data-quality flag, and the flag's lift."""
    b = borrowers(spark, folder)
    lab = F.col(LABEL)
    aggs = [F.avg(lab).alias("_base")]
    rows = []
    for i, (name, cond) in enumerate(quality_flags().items()):
        aggs += [F.count_if(cond).cast("long").alias(f"nf{i}"), F.avg(F.when(cond, lab)).alias(f"rf{i}"),
                 F.count_if(~cond).cast("long").alias(f"no{i}"), F.avg(F.when(~cond, lab)).alias(f"ro{i}")]
        rows.append(F.struct(F.lit(name).alias("flag"), F.col(f"nf{i}").alias("rows_flagged"),
                             F.col(f"rf{i}").alias("rate_flagged"), F.col(f"no{i}").alias("rows_other"),
                             F.col(f"ro{i}").alias("rate_other"),
                             F.try_divide(F.col(f"rf{i}"), F.col("_base")).alias("lift")))
    return b.agg(*aggs).select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- cleaning

def _recoded(b: DataFrame, maxima: dict) -> DataFrame:
    """Rows with flags, sentinel codes and caps applied and the debt column split, gaps still open."""
    df = b.select(*b.columns, *[c.cast("int").alias(n) for n, c in quality_flags().items()])
    no_income = F.col("monthly_income").isNull() | (F.col("monthly_income") == 0)
    return df.select(
        *[c for c in df.columns if c not in PAST_DUE + ["age", UTIL, "debt_ratio"]],
        *[F.when(F.col(c).isin(SENTINEL_CODES), F.lit(maxima[c])).otherwise(F.col(c)).cast("int").alias(c)
          for c in PAST_DUE],
        F.when(F.col("age") == 0, None).otherwise(F.col("age")).cast("double").alias("age"),
        F.when(F.col(UTIL) > UTIL_CAP, float(UTIL_CAP)).otherwise(F.col(UTIL)).alias(UTIL),
        F.when(no_income, F.col("debt_ratio")).otherwise(F.lit(0.0)).alias("debt_amount"),
        F.when(no_income, None).otherwise(
            F.when(F.col("debt_ratio") > DEBT_RATIO_CAP, float(DEBT_RATIO_CAP)).otherwise(F.col("debt_ratio"))
        ).cast("double").alias("debt_ratio"))


def fit_cleaning(b: DataFrame) -> tuple[dict, dict]:
    """What cleaning takes from a table: the largest real value of each sentinel column, and the medians."""
    maxima = b.agg(*[F.max(F.when(~F.col(c).isin(SENTINEL_CODES), F.col(c))).alias(c) for c in PAST_DUE]).first().asDict()
    long = profiling.long_values(_recoded(b, maxima), MEDIAN_FILLED)
    medians = exact_percentiles(long, ["column_name"], "value", {"m": 0.5})
    return maxima, {r["column_name"]: r["m"] for r in medians.collect()}


def clean_borrowers(b: DataFrame, fitted: tuple[dict, dict] | None = None) -> DataFrame:
    """Cleaning that keeps every row, in this order: flags; sentinel codes replaced by the
    column's largest other value; age 0 to missing; utilisation capped at 13; the debt
    ratio split into a ratio and an amount where income is missing or 0; ratio capped
    at 3; medians for missing income, ratio and age; 0 for missing dependents.

    The statistics are two small aggregates (three maxima, three exact medians), of ``b`` itself
    unless those of another table are given as ``fitted``; everything else is one projection.
    """
    maxima, med = fitted or fit_cleaning(b)
    df = _recoded(b, maxima)
    df = df.select(*[c for c in df.columns if c not in MEDIAN_FILLED + ["number_of_dependents"]],
                   *[F.coalesce(F.col(c), F.lit(med.get(c))).alias(c) for c in MEDIAN_FILLED],
                   F.coalesce(F.col("number_of_dependents"), F.lit(0)).cast("int").alias("number_of_dependents"))
    return df.select("borrower_id", LABEL, UTIL, "age", LATE_30, "debt_ratio", "monthly_income",
                     "number_of_open_credit_lines_and_loans", LATE_90, "number_real_estate_loans_or_lines",
                     LATE_60, "number_of_dependents", "late_sentinel", "income_missing",
                     "dependents_missing", "debt_amount")


def credit_cleaning(spark, folder):
    """Clean the borrower table without dropping rows and write it."""
    return write_table(clean_borrowers(borrowers(spark, folder)), "borrowers_clean")


def credit_cleaning_audit(spark, folder):
    """Row count, missing values and range of every column of the cleaned table."""
    raw = borrowers(spark, folder)
    clean = clean_borrowers(raw)
    n_in = raw.count()
    cols = clean.columns
    a = clean.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).cast("long").alias(f"_n{i}") for i, c in enumerate(cols)],
                  *[F.min(F.col(c).cast("double")).alias(f"_lo{i}") for i, c in enumerate(cols)],
                  *[F.max(F.col(c).cast("double")).alias(f"_hi{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                     F.lit(n_in).cast("long").alias("input_rows"), F.col(f"_n{i}").alias("nulls"),
                     F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
            for i, c in enumerate(cols)]
    return a.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- split

def split_borrowers(b: DataFrame) -> DataFrame:
    return stratified_split(b, "borrower_id", LABEL, test_size=0.3, seed=42)


def credit_stratified_split(spark, folder):
    """Exact, repeatable 70/30 split keeping the default share; written as a table."""
    s = split_borrowers(borrowers(spark, folder).select("borrower_id", LABEL))
    return write_table(s.select("borrower_id", F.col(LABEL).alias("label"), "split"), "credit_split")


def credit_split_summary(spark, folder):
    """Rows, defaulters and default rate on each side of the split."""
    s = split_borrowers(borrowers(spark, folder).select("borrower_id", LABEL))
    return split_summary(s, LABEL, names=("rows", "defaults", "default_rate"))


def credit_class_weights(spark, folder):
    """Balanced and positive-scale class weights from the training side."""
    s = split_borrowers(borrowers(spark, folder).select("borrower_id", LABEL))
    return class_weights(s.filter(F.col("split") == "train"), LABEL)


# ---------------------------------------------------------------- reference SQL

def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CREDIT_DESCRIBE_SQL = _union([
    f"""SELECT '{c}' AS column_name, COUNT({c})::BIGINT AS count, AVG({c}) AS mean,
       CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP({c}) END AS std, MIN({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
       MAX({c})::DOUBLE AS max FROM borrowers""" for c in COLUMNS])

CREDIT_GROUP_MEANS_SQL = _union([
    f"""SELECT {LABEL} AS label, '{c}' AS column_name, COUNT({c})::BIGINT AS n, AVG({c}) AS mean
FROM borrowers GROUP BY {LABEL}""" for c in PREDICTORS])

CREDIT_TABLE_INFO_SQL = _union([
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT(*)::BIGINT AS rows, COUNT({c})::BIGINT AS non_null,
       (COUNT(*) - COUNT({c}))::BIGINT AS nulls, 100.0 * (COUNT(*) - COUNT({c})) / COUNT(*) AS null_pct
FROM borrowers""" for c, t in [("borrower_id", "bigint")] + [
        (c, "double" if c in (UTIL, "debt_ratio", "monthly_income") else "int") for c in COLUMNS]])

CREDIT_CORRELATION_MATRIX_SQL = _union([
    f"""SELECT '{x}' AS col_x, '{y}' AS col_y, REGR_COUNT({y}, {x})::BIGINT AS n,
       CASE WHEN REGR_COUNT({y}, {x}) >= 2 AND REGR_SXX({y}, {x}) > 0 AND REGR_SYY({y}, {x}) > 0
            THEN GREATEST(-1, LEAST(1, REGR_SXY({y}, {x}) / SQRT(REGR_SXX({y}, {x}) * REGR_SYY({y}, {x})))) END AS r
FROM borrowers""" for x in COLUMNS for y in COLUMNS])

CREDIT_ANOMALY_SHARE_SQL = _union([
    f"""SELECT '{c}' AS column_name, {float(v)}::DOUBLE AS cutoff, COUNT({c})::BIGINT AS non_null,
       COUNT(*) FILTER (WHERE {c} >= {v})::BIGINT AS anomalies,
       (COUNT(*) FILTER (WHERE {c} >= {v}))::DOUBLE / NULLIF(COUNT({c}), 0) AS anomaly_share,
       COUNT({c}) FILTER (WHERE {c} < {v})::BIGINT AS rest_count,
       AVG({c}) FILTER (WHERE {c} < {v}) AS rest_mean,
       CASE WHEN COUNT({c}) FILTER (WHERE {c} < {v}) >= 2 THEN STDDEV_SAMP({c}) FILTER (WHERE {c} < {v}) END AS rest_std,
       MIN({c}) FILTER (WHERE {c} < {v})::DOUBLE AS rest_min,
       quantile_cont({c}, 0.5) FILTER (WHERE {c} < {v}) AS rest_median,
       MAX({c}) FILTER (WHERE {c} < {v})::DOUBLE AS rest_max
FROM borrowers""" for c, v in CUTOFFS.items()])

CREDIT_OUTLIER_SIGNAL_SQL = _union([
    f"""SELECT '{c}' AS column_name, {float(v)}::DOUBLE AS cutoff,
       COUNT(*) FILTER (WHERE {c} > {v})::BIGINT AS n_outliers,
       AVG({LABEL}) FILTER (WHERE {c} <= {v}) AS rate_inside,
       AVG({LABEL}) FILTER (WHERE {c} > {v}) AS rate_outliers,
       (AVG({LABEL}) FILTER (WHERE {c} > {v})) / NULLIF(AVG({LABEL}), 0) AS lift
FROM borrowers""" for c, v in CUTOFFS.items()])

CREDIT_TAIL_LIFT_SQL = _union([
    f"""SELECT '{c}' AS column_name, {float(t)}::DOUBLE AS threshold, COUNT(*) FILTER (WHERE {c} > {t})::BIGINT AS rows,
       AVG({LABEL}) FILTER (WHERE {c} > {t}) AS default_rate,
       (AVG({LABEL}) FILTER (WHERE {c} > {t})) / NULLIF(AVG({LABEL}), 0) AS lift
FROM borrowers""" for c, ts in TAIL_THRESHOLDS.items() for t in ts])

UTILIZATION_BAND_RATE_SQL = _union([
    f"""SELECT '{name}' AS band, COUNT(*) FILTER (WHERE {UTIL} > {lo} AND {UTIL} <= {hi})::BIGINT AS rows,
       AVG({LABEL}) FILTER (WHERE {UTIL} > {lo} AND {UTIL} <= {hi}) AS default_rate,
       (AVG({LABEL}) FILTER (WHERE {UTIL} > {lo} AND {UTIL} <= {hi})) / NULLIF(AVG({LABEL}), 0) AS lift
FROM borrowers""" for name, lo, hi in UTIL_BANDS])

CREDIT_FLAG_SIGNAL_SQL = _union([
    f"""SELECT '{name}' AS flag, COUNT(*) FILTER (WHERE {cond})::BIGINT AS rows_flagged,
       AVG({LABEL}) FILTER (WHERE {cond}) AS rate_flagged,
       COUNT(*) FILTER (WHERE NOT ({cond}))::BIGINT AS rows_other,
       AVG({LABEL}) FILTER (WHERE NOT ({cond})) AS rate_other,
       (AVG({LABEL}) FILTER (WHERE {cond})) / NULLIF(AVG({LABEL}), 0) AS lift
FROM borrowers""" for name, cond in [("late_sentinel", f"{LATE_90} IN (96, 98)"),
                                     ("income_missing", "monthly_income IS NULL"),
                                     ("dependents_missing", "number_of_dependents IS NULL")]])

INCOME_DEBT_CROSSTAB_SQL = """
WITH g AS (SELECT debt_ratio > 1 AS debt_ratio_above_1, (monthly_income IS NULL OR monthly_income = 0) AS no_income,
                  COUNT(*) AS rows FROM borrowers GROUP BY 1, 2),
r AS (SELECT debt_ratio_above_1, SUM(rows) AS tot FROM g GROUP BY 1),
f AS (SELECT r.debt_ratio_above_1, v.no_income, r.tot FROM r, (VALUES (true), (false)) v(no_income))
SELECT f.debt_ratio_above_1, f.no_income, COALESCE(g.rows, 0)::BIGINT AS rows, COALESCE(g.rows, 0)::DOUBLE / f.tot AS share
FROM f LEFT JOIN g USING (debt_ratio_above_1, no_income)
"""

DUPLICATE_BORROWER_ROWS_SQL = f"""
SELECT {", ".join(COLUMNS)}, COUNT(*)::BIGINT AS occurrences FROM borrowers
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in COLUMNS)}
GROUP BY ALL HAVING COUNT(*) >= 2
"""

CREDIT_BOX_STATS_SQL = _union([
    f"""SELECT '{c}' AS column_name, label, q1, median, q3,
       (SELECT MIN({c}) FROM borrowers b WHERE b.{LABEL} = q.label AND {c} >= q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_whisker,
       (SELECT MAX({c}) FROM borrowers b WHERE b.{LABEL} = q.label AND {c} <= q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_whisker,
       (SELECT COUNT(*) FROM borrowers b WHERE b.{LABEL} = q.label AND
          ({c} < (SELECT MIN({c}) FROM borrowers b2 WHERE b2.{LABEL} = q.label AND {c} >= q1 - 1.5 * (q3 - q1))
           OR {c} > (SELECT MAX({c}) FROM borrowers b2 WHERE b2.{LABEL} = q.label AND {c} <= q3 + 1.5 * (q3 - q1))))::BIGINT AS beyond
FROM (SELECT {LABEL} AS label, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
             quantile_cont({c}, 0.75) AS q3 FROM borrowers WHERE {c} IS NOT NULL GROUP BY {LABEL}) q"""
    for c in CUTOFFS])

CREDIT_CLEANING_SQL = f"""
WITH m AS (SELECT {", ".join(f"MAX({c}) FILTER (WHERE {c} NOT IN (96, 98)) AS m_{c}" for c in PAST_DUE)} FROM borrowers),
s AS (
  SELECT borrower_id, {LABEL},
         CASE WHEN {UTIL} > 13 THEN 13.0 ELSE {UTIL} END AS {UTIL},
         CASE WHEN age = 0 THEN NULL ELSE age END::DOUBLE AS age,
         {", ".join(f"CASE WHEN {c} IN (96, 98) THEN m_{c} ELSE {c} END::INT AS {c}" for c in PAST_DUE)},
         CASE WHEN monthly_income IS NULL OR monthly_income = 0 THEN NULL
              WHEN debt_ratio > 3 THEN 3.0 ELSE debt_ratio END AS debt_ratio,
         monthly_income, number_of_open_credit_lines_and_loans, number_real_estate_loans_or_lines,
         number_of_dependents,
         CASE WHEN {LATE_90} IN (96, 98) THEN 1 ELSE 0 END AS late_sentinel,
         CASE WHEN monthly_income IS NULL THEN 1 ELSE 0 END AS income_missing,
         CASE WHEN number_of_dependents IS NULL THEN 1 ELSE 0 END AS dependents_missing,
         CASE WHEN monthly_income IS NULL OR monthly_income = 0 THEN debt_ratio ELSE 0.0 END AS debt_amount
  FROM borrowers, m),
med AS (SELECT median(monthly_income) AS mi, median(debt_ratio) AS dr, median(age) AS ag FROM s)
SELECT borrower_id, {LABEL}, {UTIL}, COALESCE(age, ag) AS age, {LATE_30}, COALESCE(debt_ratio, dr) AS debt_ratio,
       COALESCE(monthly_income, mi) AS monthly_income, number_of_open_credit_lines_and_loans, {LATE_90},
       number_real_estate_loans_or_lines, {LATE_60}, COALESCE(number_of_dependents, 0)::INT AS number_of_dependents,
       late_sentinel::INT AS late_sentinel, income_missing::INT AS income_missing,
       dependents_missing::INT AS dependents_missing, debt_amount
FROM s, med
"""


def _split_summary_sql(source: str, label: str, pos_name: str, rate_name: str, test_size: str) -> str:
    """Per-side rows and positives under exact largest-remainder quotas."""
    return f"""WITH c AS (SELECT {label} AS y, COUNT(*)::BIGINT AS k FROM {source} GROUP BY 1),
n AS (SELECT SUM(k) AS n, CEIL({test_size} * SUM(k))::BIGINT AS t FROM c),
q AS (SELECT y, k, FLOOR(t * k / n)::BIGINT AS fq, (t * k) % n AS rem, t FROM c, n),
l AS (SELECT t - SUM(fq) AS left_over FROM q GROUP BY t),
o AS (SELECT y, k, fq + CASE WHEN row_number() OVER (ORDER BY rem DESC, y ASC) <= (SELECT left_over FROM l) THEN 1 ELSE 0 END AS tq FROM q)
SELECT 'test' AS split, SUM(tq)::BIGINT AS rows, SUM(tq) FILTER (WHERE y = 1)::BIGINT AS {pos_name},
       (SUM(tq) FILTER (WHERE y = 1))::DOUBLE / SUM(tq) AS {rate_name} FROM o
UNION ALL
SELECT 'train', SUM(k - tq)::BIGINT, SUM(k - tq) FILTER (WHERE y = 1)::BIGINT,
       (SUM(k - tq) FILTER (WHERE y = 1))::DOUBLE / SUM(k - tq) FROM o"""


CREDIT_SPLIT_SUMMARY_SQL = _split_summary_sql("borrowers", LABEL, "defaults", "default_rate", "0.3")

CREDIT_CLASS_WEIGHTS_SQL = f"""WITH s AS ({CREDIT_SPLIT_SUMMARY_SQL}),
tr AS (SELECT rows AS m, defaults AS m1, rows - defaults AS m0 FROM s WHERE split = 'train')
SELECT 0 AS label, m0 AS train_rows, m::DOUBLE / (2 * m0) AS balanced_weight, 1.0::DOUBLE AS scale_pos_weight FROM tr WHERE m0 > 0
UNION ALL
SELECT 1, m1, m::DOUBLE / (2 * m1), m0::DOUBLE / m1 FROM tr WHERE m1 > 0"""

CREDIT_CLEANING_AUDIT_SQL = "WITH c AS (" + CREDIT_CLEANING_SQL + ")\n" + _union([
    f"""SELECT '{c}' AS column_name, COUNT(*)::BIGINT AS rows, (SELECT COUNT(*) FROM borrowers)::BIGINT AS input_rows,
       (COUNT(*) - COUNT({c}))::BIGINT AS nulls, MIN({c})::DOUBLE AS min_value, MAX({c})::DOUBLE AS max_value FROM c"""
    for c in ["borrower_id", LABEL, UTIL, "age", LATE_30, "debt_ratio", "monthly_income",
              "number_of_open_credit_lines_and_loans", LATE_90, "number_real_estate_loans_or_lines", LATE_60,
              "number_of_dependents", "late_sentinel", "income_missing", "dependents_missing", "debt_amount"]])


def histogram_sql(long_values_sql: str, keys: str, bins: int, extra: bool = False) -> str:
    """Equal-width histogram over (keys..., value) rows; every bin present, the
    last bin closed, constant groups widened by 0.5 on each side."""
    k = ", ".join(x.strip() for x in keys.split(","))
    return f"""WITH v AS (SELECT * FROM ({long_values_sql}) WHERE value IS NOT NULL),
r AS (SELECT {k}, COUNT(*) AS n,
             CASE WHEN MIN(value) = MAX(value) THEN MIN(value) - 0.5 ELSE MIN(value) END AS lo,
             CASE WHEN MIN(value) = MAX(value) THEN MAX(value) + 0.5 ELSE MAX(value) END AS hi FROM v GROUP BY {k}),
rw AS (SELECT *, (hi - lo) / {bins} AS w FROM r),
b AS (SELECT v.*, rw.lo, rw.w, FLOOR((value - rw.lo) / rw.w)::BIGINT AS i0 FROM v JOIN rw USING ({k})),
c AS (SELECT {k}, LEAST(GREATEST(CASE WHEN value < lo + i0 * w THEN i0 - 1
                                      WHEN value >= lo + (i0 + 1) * w THEN i0 + 1 ELSE i0 END, 0), {bins - 1}) AS bin,
             COUNT(*) AS cnt FROM b GROUP BY ALL)
SELECT {k}, g.bin::INT AS bin, rw.lo + g.bin * rw.w AS lower, rw.lo + (g.bin + 1) * rw.w AS upper,
       COALESCE(c.cnt, 0)::BIGINT AS count{", COALESCE(c.cnt, 0)::DOUBLE / (rw.n * rw.w) AS density, COALESCE(c.cnt, 0)::DOUBLE / rw.n AS fraction" if extra else ""}
FROM rw CROSS JOIN (SELECT range AS bin FROM range({bins})) g LEFT JOIN c USING ({k}, bin)"""


CREDIT_HISTOGRAMS_SQL = histogram_sql(
    " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM borrowers" for c in COLUMNS),
    "column_name", 500)


def credit_scorecard(spark, folder):
    """Points that each value of a borrower adds to the risk of default, written as a table."""
    card = scorecard(borrowers(spark, folder), PREDICTORS, F.col(LABEL) == 1)
    return write_table(card.withColumnRenamed("positives", "defaulters"), "credit_scorecard")
