"""Fraud analysis jobs over the mobile-money ledger (``mobile_txns``).

Where copies of a transaction were re-delivered, rows sharing a ``txn_id``
count once. Each ``*_SQL`` constant states the same result in plain SQL over
the tables as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import as_money, cycle_position, in_positions
from riskloom.operators import profiling, risk
from riskloom.operators.relational import unique_by
from riskloom.sources.tables import read_table

NUMERIC_LEDGER_COLUMNS = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                          "newbalanceDest", "isFraud", "isFlaggedFraud"]
RISKY_TYPES = ["TRANSFER", "CASH_OUT"]
NIGHT_HOURS = [2, 3, 4, 5, 6]
LARGE_TRANSFER = 200_000


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ledger exactly as stored, copies included."""
    return read_table(spark, folder, "mobile_txns")


def transactions(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """One row per txn_id. Naming ``cols`` prunes the scan before the de-duplication shuffle."""
    df = ledger(spark, folder)
    if cols:
        df = df.select("txn_id", *[c for c in cols if c != "txn_id"])
    return unique_by(df, "txn_id")


# ---------------------------------------------------------------- SQL reports

def loss_by_type(spark, folder):
    """Fraud concentration per transaction type as stored (dirty spellings separate)."""
    return risk.loss_by_segment(transactions(spark, folder, "type", "isFraud", "amount"), "type")


LOSS_BY_TYPE_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns)
SELECT type,
       COUNT(*)::BIGINT AS total_transactions,
       COUNT(*) FILTER (WHERE isFraud = 1)::BIGINT AS fraud_count,
       ROUND(COUNT(*) FILTER (WHERE isFraud = 1)::DECIMAL(20,0) * 100 / COUNT(*)::DECIMAL(20,0), 4)::DOUBLE AS fraud_pct,
       SUM(amount::DECIMAL(18,2))::DOUBLE AS total_amount,
       SUM(amount::DECIMAL(18,2)) FILTER (WHERE isFraud = 1)::DOUBLE AS total_fraud_amount,
       ROUND(SUM(amount::DECIMAL(18,2)) FILTER (WHERE isFraud = 1) * 100
             / NULLIF(SUM(amount::DECIMAL(18,2)), 0), 4)::DOUBLE AS amount_loss_pct
FROM t GROUP BY type ORDER BY fraud_count DESC
"""


def portfolio_loss(spark, folder):
    """Money lost to fraud against legitimate volume, over the whole ledger."""
    return risk.portfolio_loss(transactions(spark, folder, "isFraud", "amount"))


PORTFOLIO_LOSS_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns)
SELECT SUM(amount::DECIMAL(18,2)) FILTER (WHERE isFraud = 1)::DOUBLE AS total_fraud_loss,
       SUM(amount::DECIMAL(18,2)) FILTER (WHERE isFraud = 0)::DOUBLE AS total_legit_volume,
       ROUND(SUM(amount::DECIMAL(18,2)) FILTER (WHERE isFraud = 1) * 100
             / NULLIF(SUM(amount::DECIMAL(18,2)) FILTER (WHERE isFraud = 0), 0), 4)::DOUBLE AS pct_lost_to_fraud
FROM t
"""


def hourly_fraud_rate(spark, folder):
    """Transactions, frauds and fraud % per hour of day (step mod 24), highest rate first."""
    return risk.cyclic_rate(transactions(spark, folder, "step", "isFraud"))


HOURLY_FRAUD_RATE_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns)
SELECT (step % 24)::INT AS hour_of_day, COUNT(*)::BIGINT AS total_transactions,
       COUNT(*) FILTER (WHERE isFraud = 1)::BIGINT AS fraud_count,
       ROUND(COUNT(*) FILTER (WHERE isFraud = 1)::DECIMAL(20,0) * 100 / COUNT(*)::DECIMAL(20,0), 4)::DOUBLE AS fraud_pct
FROM t GROUP BY 1 ORDER BY fraud_pct DESC
"""


def type_stats_report(spark, folder):
    """Dashboard table: rows, frauds and fraud share (a fraction) per stored type."""
    return risk.segment_rate(transactions(spark, folder, "type", "isFraud"), "type",
                             names=("total", "fraud", "fraud_pct"))


TYPE_STATS_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns)
SELECT type, COUNT(*)::BIGINT AS total, COUNT(*) FILTER (WHERE isFraud = 1)::BIGINT AS fraud,
       (COUNT(*) FILTER (WHERE isFraud = 1))::DOUBLE / COUNT(*) AS fraud_pct
FROM t GROUP BY type
"""


def hourly_stats_report(spark, folder):
    """Dashboard table: transactions, frauds and fraud share (a fraction) per hour of day."""
    return risk.cyclic_rate(transactions(spark, folder, "step", "isFraud"),
                            names=("total_tx", "fraud_tx", "fraud_pct"), as_fraction=True)


HOURLY_STATS_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns)
SELECT (step % 24)::INT AS hour_of_day, COUNT(*)::BIGINT AS total_tx,
       COUNT(*) FILTER (WHERE isFraud = 1)::BIGINT AS fraud_tx,
       (COUNT(*) FILTER (WHERE isFraud = 1))::DOUBLE / COUNT(*) AS fraud_pct
FROM t GROUP BY 1
"""


def fraud_counterparties(spark, folder):
    """Distinct (origin, destination) pairs of frauds where neither side is a merchant."""
    return risk.counterparty_pairs(ledger(spark, folder).select("nameOrig", "nameDest", "isFraud"))


FRAUD_COUNTERPARTIES_SQL = """
SELECT DISTINCT 1::INT AS isfraud, nameOrig AS nameorig, nameDest AS namedest
FROM mobile_txns
WHERE isFraud = 1 AND NOT starts_with(nameOrig, 'M') AND NOT starts_with(nameDest, 'M')
"""


def onward_transfers(spark, folder):
    """Each fraud paired with every later transaction its recipient sends."""
    return risk.onward_transfers(transactions(spark, folder, "step", "type", "amount", "nameOrig",
                                              "nameDest", "isFraud"))


ONWARD_TRANSFERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns)
SELECT a.txn_id AS fraud_txn_id, b.txn_id AS resend_txn_id, a.nameDest AS mule_account,
       a.amount AS amount_received, b.amount AS amount_resent, b.type AS resend_type,
       a.isFraud AS a_isfraud, b.isFraud AS b_isfraud
FROM t a JOIN t b ON b.nameOrig = a.nameDest AND b.step >= a.step
WHERE a.isFraud = 1
"""


def onward_transfer_summary(spark, folder):
    """Pair count, mule accounts and fraudulent resends over the onward pairs."""
    return risk.onward_transfer_summary(transactions(spark, folder, "step", "nameOrig", "nameDest", "isFraud"))


ONWARD_TRANSFER_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns),
p AS (SELECT a.nameDest AS acct, b.isFraud AS bf
      FROM t a JOIN t b ON b.nameOrig = a.nameDest AND b.step >= a.step WHERE a.isFraud = 1)
SELECT COUNT(*)::BIGINT AS total_resends, COUNT(DISTINCT acct)::BIGINT AS unique_mule_accounts,
       SUM(bf)::BIGINT AS resends_that_are_fraud
FROM p
"""


def mule_chain_reach(spark, folder):
    """Accounts reachable from fraud recipients by chains of later onward transfers."""
    return risk.mule_chain_reach(spark, transactions(spark, folder, "step", "nameOrig", "nameDest", "isFraud"))


MULE_CHAIN_REACH_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT * FROM mobile_txns),
e AS (SELECT DISTINCT nameOrig AS src, nameDest AS dst, step FROM t),
r(account, hops, step) USING KEY (account, hops) AS (
  SELECT nameDest, 1, MIN(step) FROM t WHERE isFraud = 1 GROUP BY nameDest
  UNION
  SELECT e.dst, r.hops + 1, MIN(e.step)
  FROM r JOIN e ON e.src = r.account AND e.step >= r.step
  WHERE r.hops < 60
  GROUP BY e.dst, r.hops + 1
)
SELECT account, MIN(hops)::INT AS min_hops, MIN(step)::INT AS min_step FROM r GROUP BY account
"""


def flag_rule_audit(spark, folder):
    """What the legacy flag catches and misses among transfers above 200,000."""
    df = transactions(spark, folder, "type", "amount", "isFraud", "isFlaggedFraud")
    return risk.rule_audit(df, (F.col("type") == "TRANSFER") & (F.col("amount") > LARGE_TRANSFER))


FLAG_RULE_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns)
SELECT isFlaggedFraud, isFraud, COUNT(*)::BIGINT AS total_tx, MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM t WHERE type = 'TRANSFER' AND amount > 200000 GROUP BY isFlaggedFraud, isFraud
"""


def _risky(spark, folder):
    df = transactions(spark, folder, "type", "amount", "oldbalanceOrg", "newbalanceOrig", "isFraud")
    return risk.risky_types(df, RISKY_TYPES)


def balance_reconciliation(spark, folder):
    """Leakage check: how often origin balances reconcile with the amount, per label."""
    return risk.reconcile_balances(_risky(spark, folder))


BALANCE_RECONCILIATION_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns WHERE type IN ('TRANSFER', 'CASH_OUT')),
e AS (SELECT isFraud, (oldbalanceOrg::DECIMAL(18,2) - amount::DECIMAL(18,2)) - newbalanceOrig::DECIMAL(18,2) AS err FROM t)
SELECT isFraud AS isfraud, COUNT(*)::BIGINT AS total_transactions,
       COUNT(*) FILTER (WHERE err = 0)::BIGINT AS orig_exact_match_count,
       COUNT(*) FILTER (WHERE err <> 0)::BIGINT AS orig_mismatch_count,
       ROUND((COUNT(*) FILTER (WHERE err <> 0))::DECIMAL(20,0) * 100 / COUNT(*)::DECIMAL(20,0), 2)::DOUBLE AS orig_mismatch_pct,
       ROUND(AVG(ABS(err)) FILTER (WHERE err <> 0), 2)::DOUBLE AS avg_inconsistency_amount
FROM e GROUP BY isFraud
"""


def _mismatch_errors(spark, folder):
    df = _risky(spark, folder).withColumn("_err", risk.balance_error())
    return df.select(F.col("isFraud").alias("isfraud"),
                     F.when(F.col("_err") != 0, F.abs(F.col("_err"))).alias("e"))


ERROR_QUANTILES = {"p25_error": 0.25, "median_error": 0.5, "p75_error": 0.75, "p95_error": 0.95}


def balance_error_quantiles(spark, folder):
    """Exact distribution of the origin balance error among mismatching rows, per label."""
    from riskloom.operators.quantiles import exact_percentiles

    errs = _mismatch_errors(spark, folder)
    base = errs.groupBy("isfraud").agg(F.count("e").alias("total_mismatches"),
                                       F.min("e").alias("_min"), F.max("e").alias("_max"))
    q = exact_percentiles(errs, ["isfraud"], "e", ERROR_QUANTILES)
    out = base.join(q, "isfraud", "left")
    return out.select("isfraud", "total_mismatches",
                      F.round("_min", 2).cast("double").alias("min_error"),
                      *[F.round(k, 2).cast("double").alias(k) for k in ERROR_QUANTILES],
                      F.round("_max", 2).cast("double").alias("max_error"))


BALANCE_ERROR_QUANTILES_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns WHERE type IN ('TRANSFER', 'CASH_OUT')),
e AS (SELECT isFraud AS isfraud, ABS((oldbalanceOrg::DECIMAL(18,2) - amount::DECIMAL(18,2)) - newbalanceOrig::DECIMAL(18,2)) AS e FROM t),
m AS (SELECT isfraud, CASE WHEN e <> 0 THEN e::DOUBLE END AS e FROM e)
SELECT isfraud, COUNT(e)::BIGINT AS total_mismatches,
       ROUND(MIN(e), 2) AS min_error,
       ROUND(quantile_cont(e, 0.25), 2) AS p25_error,
       ROUND(quantile_cont(e, 0.5), 2) AS median_error,
       ROUND(quantile_cont(e, 0.75), 2) AS p75_error,
       ROUND(quantile_cont(e, 0.95), 2) AS p95_error,
       ROUND(MAX(e), 2) AS max_error
FROM m GROUP BY isfraud
"""


def balance_error_quantiles_approx(spark, folder):
    """Same as the exact distribution but with one-pass approximate percentiles
    (rank error at most 1/10,000), for cluster-scale ledgers."""
    errs = _mismatch_errors(spark, folder).withColumn("e", F.col("e").cast("double"))
    qs = list(ERROR_QUANTILES.values())
    g = errs.groupBy("isfraud").agg(F.count("e").alias("total_mismatches"), F.min("e").alias("min_error"),
                                    F.max("e").alias("max_error"),
                                    F.percentile_approx("e", qs, 10000).alias("_q"))
    return g.select("isfraud", "total_mismatches", F.round("min_error", 2).alias("min_error"),
                    *[F.round(F.col("_q")[i], 2).alias(k) for i, k in enumerate(ERROR_QUANTILES)],
                    F.round("max_error", 2).alias("max_error"))


# ---------------------------------------------------------------- features

def feature_view(df: DataFrame) -> DataFrame:
    """Leakage-free model features: transfers and cash-outs only; balances and
    account codes are never output because they leak the label."""
    return df.filter(F.col("type").isin(RISKY_TYPES)).select(
        "txn_id", "amount", "type", "step", cycle_position("step").alias("hour_of_day"),
        in_positions("step", NIGHT_HOURS).alias("is_night"), F.col("isFraud").alias("isfraud"))


def fraud_feature_view(spark, folder):
    """Publish the feature view as ``fraud_features`` (replacing any earlier one) and read it back."""
    feature_view(transactions(spark, folder, "amount", "type", "step", "isFraud")) \
        .createOrReplaceTempView("fraud_features")
    return spark.table("fraud_features")


FRAUD_FEATURE_VIEW_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns)
SELECT txn_id, amount, type, step, (step % 24)::INT AS hour_of_day,
       CASE WHEN step % 24 IN (2, 3, 4, 5, 6) THEN 1 ELSE 0 END AS is_night, isFraud AS isfraud
FROM t WHERE type IN ('TRANSFER', 'CASH_OUT')
"""


def night_flag_rate(spark, folder):
    """Fraud rate inside and outside the night window, and the night lift."""
    fv = feature_view(transactions(spark, folder, "amount", "type", "step", "isFraud"))
    g = fv.groupBy("is_night").agg(F.count(F.lit(1)).alias("rows"),
                                   F.sum("isfraud").cast("long").alias("frauds"))
    base = g.agg((F.sum("frauds") / F.sum("rows")).alias("_base"))
    return g.join(F.broadcast(base), how="left").select(
        "is_night", "rows", "frauds", (F.col("frauds") / F.col("rows")).alias("fraud_rate"),
        F.try_divide(F.col("frauds") / F.col("rows"), F.when(F.col("_base") != 0, F.col("_base"))).alias("lift"))


NIGHT_FLAG_RATE_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns WHERE type IN ('TRANSFER', 'CASH_OUT')),
g AS (SELECT CASE WHEN step % 24 IN (2, 3, 4, 5, 6) THEN 1 ELSE 0 END AS is_night,
             COUNT(*)::BIGINT AS rows, SUM(isFraud)::BIGINT AS frauds FROM t GROUP BY 1),
b AS (SELECT SUM(frauds)::DOUBLE / SUM(rows) AS base FROM g)
SELECT is_night, rows, frauds, frauds::DOUBLE / rows AS fraud_rate,
       (frauds::DOUBLE / rows) / NULLIF(base, 0) AS lift
FROM g, b
"""


# ---------------------------------------------------------------- profiling

def txn_table_info(spark, folder):
    """Profile of the raw ledger as stored (copies included)."""
    return profiling.table_info(ledger(spark, folder))


TXN_TABLE_INFO_SQL = """
SELECT column_name, data_type, rows, non_null, rows - non_null AS nulls,
       100.0 * (rows - non_null) / rows AS null_pct
FROM (
  SELECT UNNEST([
    {'column_name': 'txn_id', 'data_type': 'bigint', 'non_null': COUNT(txn_id)},
    {'column_name': 'step', 'data_type': 'int', 'non_null': COUNT(step)},
    {'column_name': 'type', 'data_type': 'string', 'non_null': COUNT(type)},
    {'column_name': 'amount', 'data_type': 'double', 'non_null': COUNT(amount)},
    {'column_name': 'nameOrig', 'data_type': 'string', 'non_null': COUNT(nameOrig)},
    {'column_name': 'oldbalanceOrg', 'data_type': 'double', 'non_null': COUNT(oldbalanceOrg)},
    {'column_name': 'newbalanceOrig', 'data_type': 'double', 'non_null': COUNT(newbalanceOrig)},
    {'column_name': 'nameDest', 'data_type': 'string', 'non_null': COUNT(nameDest)},
    {'column_name': 'oldbalanceDest', 'data_type': 'double', 'non_null': COUNT(oldbalanceDest)},
    {'column_name': 'newbalanceDest', 'data_type': 'double', 'non_null': COUNT(newbalanceDest)},
    {'column_name': 'isFraud', 'data_type': 'int', 'non_null': COUNT(isFraud)},
    {'column_name': 'isFlaggedFraud', 'data_type': 'int', 'non_null': COUNT(isFlaggedFraud)},
    {'column_name': 'logged_at', 'data_type': 'timestamp', 'non_null': COUNT(logged_at)}
  ], recursive := true), COUNT(*) AS rows
  FROM mobile_txns
)
"""


def txn_amount_by_class(spark, folder):
    """Amount statistics separately for fraud and legitimate transactions."""
    d = profiling.describe(transactions(spark, folder, "amount", "isFraud"), ["amount"], by=["isFraud"])
    return d.drop("column_name")


TXN_AMOUNT_BY_CLASS_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns)
SELECT isFraud, COUNT(amount)::BIGINT AS count, AVG(amount) AS mean,
       CASE WHEN COUNT(amount) >= 2 THEN STDDEV_SAMP(amount) END AS std, MIN(amount) AS min,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75, MAX(amount) AS max
FROM t GROUP BY isFraud
"""


def txn_correlation_matrix(spark, folder):
    """Pairwise Pearson correlation of the numeric ledger columns."""
    return profiling.correlation_matrix(transactions(spark, folder, *NUMERIC_LEDGER_COLUMNS),
                                        NUMERIC_LEDGER_COLUMNS)


def txn_histograms(spark, folder):
    """500-bin equal-width histograms of every numeric ledger column."""
    df = transactions(spark, folder, *NUMERIC_LEDGER_COLUMNS)
    return profiling.histogram(profiling.long_values(df, NUMERIC_LEDGER_COLUMNS), ["column_name"], 500)


def step_histogram_by_class(spark, folder):
    """200-bin histogram of the step per class, each class on its own range."""
    df = transactions(spark, folder, "step", "isFraud")
    longv = df.select("isFraud", F.col("step").cast("double").alias("value"))
    h = profiling.histogram(longv, ["isFraud"], 200, with_totals=True)
    return h.select("isFraud", "bin", "lower", "upper", "count",
                    (F.col("count") / (F.col("_n") * F.col("_w"))).alias("density"),
                    (F.col("count") / F.col("_n")).alias("fraction"))


def txn_distinct_accounts_approx(spark, folder):
    """Distinct senders and receivers per type, for sizing account-level work.

    Each count is exact: the distinct pairs of type and value are made first, with a partial step in
    every task, and then counted.
    """
    df = ledger(spark, folder).select("type", F.col("txn_id").alias("rows"), F.col("nameOrig").alias("senders"),
                                      F.col("nameDest").alias("receivers"))
    rows, senders, receivers = (df.select("type", c).distinct().groupBy("type").agg(F.count(c).alias(c))
                                for c in ("rows", "senders", "receivers"))
    return rows.join(senders, "type").join(receivers, "type")


TXN_DISTINCT_ACCOUNTS_APPROX_SQL = """
SELECT type, COUNT(DISTINCT txn_id) AS rows, COUNT(DISTINCT nameOrig) AS senders, COUNT(DISTINCT nameDest) AS receivers
FROM mobile_txns GROUP BY type
"""


def fraud_loss_by_type_hour(spark, folder):
    """Fraud money lost per (stored type, hour of day): shows whether the night-time
    fraud peak comes from transfers or cash-outs. Money is summed exactly; a cell
    without fraud has a NULL loss."""
    df = transactions(spark, folder, "type", "step", "isFraud", "amount")
    fraud_money = F.when(F.col("isFraud") == 1, as_money("amount"))
    return df.groupBy("type", cycle_position("step").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("isFraud") == 1).cast("long").alias("frauds"),
        F.sum(fraud_money).cast("double").alias("fraud_loss"))


FRAUD_LOSS_BY_TYPE_HOUR_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns)
SELECT type, (step % 24)::INT AS hour_of_day, COUNT(*)::BIGINT AS transactions,
       COUNT(*) FILTER (WHERE isFraud = 1)::BIGINT AS frauds,
       SUM(amount::DECIMAL(18,2)) FILTER (WHERE isFraud = 1)::DOUBLE AS fraud_loss
FROM t GROUP BY 1, 2
"""


TXN_CORRELATION_MATRIX_SQL = "WITH t AS (SELECT DISTINCT * FROM mobile_txns)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS col_x, '{y}' AS col_y, REGR_COUNT({y}, {x})::BIGINT AS n,
       CASE WHEN REGR_COUNT({y}, {x}) >= 2 AND REGR_SXX({y}, {x}) > 0 AND REGR_SYY({y}, {x}) > 0
            THEN GREATEST(-1, LEAST(1, REGR_SXY({y}, {x}) / SQRT(REGR_SXX({y}, {x}) * REGR_SYY({y}, {x})))) END AS r
FROM t""" for x in NUMERIC_LEDGER_COLUMNS for y in NUMERIC_LEDGER_COLUMNS)


def _hist_sql():
    from riskloom.plans.credit import histogram_sql

    ledger_long = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM (SELECT DISTINCT * FROM mobile_txns)"
                                     for c in NUMERIC_LEDGER_COLUMNS)
    step_long = "SELECT isFraud, step::DOUBLE AS value FROM (SELECT DISTINCT * FROM mobile_txns)"
    return histogram_sql(ledger_long, "column_name", 500), histogram_sql(step_long, "isFraud", 200, extra=True)


TXN_HISTOGRAMS_SQL, STEP_HISTOGRAM_BY_CLASS_SQL = _hist_sql()
