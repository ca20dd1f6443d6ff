"""Account-level jobs over the ledger: history features and rings of accounts behind frauds."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.functions.scalars import as_money
from riskloom.operators.accounts import account_history, connected, fraud_links
from riskloom.plans.fraud import RISKY_TYPES, transactions
from riskloom.sources.sinks import write_table


def account_velocity_features(spark, folder):
    """Recent history of both accounts of each transfer and cash-out, written as a feature table.

    Only rows of the 24 steps before count, never those of the same step, so the features are known when the
    transaction arrives.
    """
    df = transactions(spark, folder, "step", "type", "amount", "nameOrig", "nameDest")
    history = account_history(df)
    rows = df.where(F.col("type").isin(RISKY_TYPES)).select("txn_id", "step", "nameOrig", "nameDest")
    received = history.select(F.col("account").alias("nameDest"), "step", "in_count", "in_amount", "in_senders", "last_step")
    sent = history.select(F.col("account").alias("nameOrig"), "step", "out_count", "out_amount")
    return write_table(rows.join(received, ["nameDest", "step"]).join(sent, ["nameOrig", "step"]).select(
        "txn_id", F.col("in_count").cast("long").alias("dest_in_count"), F.col("in_amount").cast("double").alias("dest_in_amount"),
        F.col("in_senders").cast("long").alias("dest_in_senders"), F.col("out_count").cast("long").alias("orig_out_count"),
        F.col("out_amount").cast("double").alias("orig_out_amount"), (F.col("step") - F.col("last_step")).cast("int").alias("dest_idle_steps")),
        "account_velocity_features")


def fraud_rings(spark, folder):
    """Accounts connected by frauds and by what the recipients of frauds send on, with totals of each ring."""
    df = transactions(spark, folder, "step", "amount", "nameOrig", "nameDest", "isFraud") \
        .where("NOT startswith(nameOrig, 'M') AND NOT startswith(nameDest, 'M')")
    members = connected(fraud_links(df)).checkpoint()
    # Both accounts of a fraud are in one ring, so the sender places it.
    frauds = df.where("isFraud = 1").groupBy(F.col("nameOrig").alias("account")).agg(
        F.count("*").alias("frauds"), F.sum(as_money("amount")).alias("amount"))
    totals = members.join(frauds, "account", "left").groupBy("group").agg(
        F.count("*").alias("ring_accounts"), F.sum("frauds").alias("ring_frauds"), F.sum("amount").cast("double").alias("ring_fraud_amount"))
    return members.join(totals, "group").select("account", F.col("group").alias("ring_id"), "ring_accounts", "ring_frauds", "ring_fraud_amount")


ACCOUNT_VELOCITY_FEATURES_SQL = """
WITH l AS (SELECT DISTINCT * FROM mobile_txns),
t AS (SELECT * FROM l WHERE type IN ('TRANSFER', 'CASH_OUT')),
received AS (
  SELECT t.txn_id, COUNT(*) AS n, SUM(h.amount::DECIMAL(18,2))::DOUBLE AS amount, COUNT(DISTINCT h.nameOrig) AS senders
  FROM t JOIN l h ON h.nameDest = t.nameDest AND h.step BETWEEN t.step - 24 AND t.step - 1 GROUP BY t.txn_id),
sent AS (
  SELECT t.txn_id, COUNT(*) AS n, SUM(h.amount::DECIMAL(18,2))::DOUBLE AS amount
  FROM t JOIN l h ON h.nameOrig = t.nameOrig AND h.step BETWEEN t.step - 24 AND t.step - 1 GROUP BY t.txn_id),
active AS (SELECT nameDest AS account, step FROM l UNION SELECT nameOrig, step FROM l),
last AS (
  SELECT t.txn_id, MAX(a.step) AS step FROM t JOIN active a ON a.account = t.nameDest AND a.step < t.step GROUP BY t.txn_id)
SELECT t.txn_id, COALESCE(r.n, 0) AS dest_in_count, COALESCE(r.amount, 0) AS dest_in_amount,
       COALESCE(r.senders, 0) AS dest_in_senders, COALESCE(s.n, 0) AS orig_out_count,
       COALESCE(s.amount, 0) AS orig_out_amount, (t.step - last.step)::INT AS dest_idle_steps
FROM t LEFT JOIN received r USING (txn_id) LEFT JOIN sent s USING (txn_id) LEFT JOIN last USING (txn_id)
"""

FRAUD_RINGS_SQL = """
WITH RECURSIVE t AS (
  SELECT DISTINCT * FROM mobile_txns WHERE NOT starts_with(nameOrig, 'M') AND NOT starts_with(nameDest, 'M')),
since AS (SELECT nameDest AS account, MIN(step) AS step FROM t WHERE isFraud = 1 GROUP BY 1),
links AS (
  SELECT nameOrig AS a, nameDest AS b FROM t WHERE isFraud = 1
  UNION SELECT t.nameOrig, t.nameDest FROM t JOIN since s ON s.account = t.nameOrig AND t.step >= s.step),
sides AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(account, id) AS (
  SELECT a, a FROM sides
  UNION SELECT s.b, r.id FROM reached r JOIN sides s ON s.a = r.account WHERE r.id < s.b),
rings AS (SELECT account, MIN(id) AS ring_id FROM reached GROUP BY account),
sizes AS (SELECT ring_id, COUNT(*) AS accounts FROM rings GROUP BY ring_id),
frauds AS (
  SELECT r.ring_id, COUNT(*) AS n, SUM(t.amount::DECIMAL(18,2))::DOUBLE AS amount
  FROM t JOIN rings r ON r.account = t.nameOrig WHERE t.isFraud = 1 GROUP BY r.ring_id)
SELECT r.account, r.ring_id, s.accounts AS ring_accounts, f.n AS ring_frauds, f.amount AS ring_fraud_amount
FROM rings r JOIN sizes s USING (ring_id) JOIN frauds f USING (ring_id)
"""
