"""Streaming ledger jobs.

The ledger is read as a file stream in arrival order. Re-delivered copies
are dropped by a streaming ``dropDuplicates`` on txn_id; because a copy may
arrive any time later, that state is kept for every id seen, in the RocksDB
state store (spilled to local disk, checkpointed to the shared folder). All
jobs run with ``availableNow`` triggers and a checkpoint, so stopping and
restarting resumes where the last committed batch ended:

* ingest appends to a Parquet file sink, whose commit log makes each batch
  land exactly once;
* alerts join two streams and are appended to a log in the same way, from which the
  first alert of each transaction is taken;
* running aggregates keep one state row per key (type or step) and write the
  complete result table per batch, overwriting it, which is idempotent.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import as_money
from riskloom.operators import models
from riskloom.operators.trees import Trees
from riskloom.plans import fraud, training
from riskloom.sources.sinks import output_dir, write_table
from riskloom.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SIM_START = "2026-03-01 00:00:00"
LATE_ALLOWANCE_HOURS = 24


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def table_stream(spark: SparkSession, source: str, name: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """The files at ``source`` (a folder, a file or a glob) as an unbounded stream with the declared
    schema of table ``name``; new files are picked up as they land, at most ``batch_bytes`` of them in
    a batch (a larger file is a batch of its own)."""
    _use_rocksdb(spark)
    r = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    if source.endswith(".parquet") and not os.path.isdir(source):
        # The file source watches folders or globs; a one-character class
        # turns a single file name into a glob matching exactly that file.
        source = source[:-1] + "[" + source[-1] + "]"
    return r.parquet(source)


def ledger_stream(spark: SparkSession, source: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """The ledger files at ``source`` as an unbounded stream."""
    return table_stream(spark, source, "mobile_txns", batch_bytes)


def ingest_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Append each distinct transaction once to the Parquet sink; returns the sink's contents."""
    q = ledger_stream(spark, source).dropDuplicates(["txn_id"]).writeStream.format("parquet") \
        .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.schema(SCHEMAS["mobile_txns"]).parquet(sink)


def _complete_to_table(agg: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    spark = agg.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    q = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(write).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(sink)


def type_loss_aggregate(stream: DataFrame) -> DataFrame:
    """Running counts and exact money totals of all and fraudulent rows per type."""
    money = as_money("amount")
    fraud = F.col("isFraud") == 1
    return stream.dropDuplicates(["txn_id"]).groupBy("type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(fraud).cast("long").alias("fraud_count"),
        F.sum(money).alias("total_amount"),
        F.sum(F.when(fraud, money)).alias("total_fraud_amount"))


def hourly_fraud_aggregate(stream: DataFrame, start: str = SIM_START,
                           allowance_hours: int = LATE_ALLOWANCE_HOURS) -> DataFrame:
    """Per simulation hour: counted rows, frauds, and rows dropped as too late.

    Step s covers [start + (s-1) h, start + s h). A row counts when it was
    logged at most ``allowance_hours`` after the end of its hour; the rule is
    decided per row from its own timestamps, so the result does not depend on
    the order or batching of arrivals.
    """
    step_end = F.timestamp_seconds(F.unix_seconds(F.lit(start).cast("timestamp")) + F.col("step") * 3600)
    deadline = step_end + F.make_dt_interval(hours=F.lit(allowance_hours))
    on_time = F.col("logged_at") <= deadline
    return stream.dropDuplicates(["txn_id"]).groupBy("step").agg(
        F.count_if(on_time).cast("long").alias("total_tx"),
        F.count_if(on_time & (F.col("isFraud") == 1)).cast("long").alias("fraud_tx"),
        F.count_if(~on_time).cast("long").alias("late_dropped"))


ALERT_ABOVE = 0.1


def alert_stream(scores: DataFrame, txns: DataFrame, above: float = ALERT_ABOVE) -> DataFrame:
    """Joins two streams: a row as soon as an alerting score and its transaction have both arrived.

    Either side may come first and by any delay, so both are kept in state, pruned to what an alert shows.
    Re-delivered rows repeat alerts; ``first_alerts`` counts them once.
    """
    hits = scores.where((F.col("subject_kind") == "txn") & (F.col("model") == "forest") & (F.col("score") > above) & ~F.isnan("score"))
    return hits.select(F.col("subject_id").alias("txn_id"), "scored_at", "score_id", "score").join(
        txns.select("txn_id", "type", "amount", "nameOrig", "nameDest"), "txn_id")


def first_alerts(alerts: DataFrame) -> DataFrame:
    """One row per transaction: its earliest alerting score (a tie goes to the smaller score_id)."""
    first = F.min(F.struct("scored_at", "score_id", "score", "type", "amount", "nameOrig", "nameDest")).alias("a")
    return alerts.groupBy("txn_id").agg(first).select(
        "txn_id", F.col("a.scored_at").alias("alerted_at"), "a.score", "a.type", "a.amount", "a.nameOrig", "a.nameDest")


def run_alerts(spark: SparkSession, scores: str, txns: str, log: str, checkpoint: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """Append all alerts that the files at ``scores`` and ``txns`` give to ``log``, each batch exactly once; returns
    the first alert of each transaction in the log.  A restart goes on where the last batch ended."""
    joined = alert_stream(table_stream(spark, scores, "model_scores", batch_bytes), ledger_stream(spark, txns, batch_bytes))
    q = joined.writeStream.format("parquet").option("path", log).option("checkpointLocation", checkpoint) \
        .outputMode("append").trigger(availableNow=True).start()
    q.awaitTermination()
    return first_alerts(spark.read.schema(joined.schema).parquet(log))


TRAINED_UNTIL = 336


def saved_scorer(spark: SparkSession, txns: DataFrame, path: str, until: int = TRAINED_UNTIL, settings: dict | None = None):
    """The fraud forest at ``path`` with the medians for its gaps; fitted on the transactions up to step ``until`` and saved
    unless an earlier run has done so, since a restarted stream has to go on with the model that it began with."""
    medians, trees = os.path.join(path, "medians"), os.path.join(path, "trees")
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(trees, "_SUCCESS")
    if not mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark):
        train = write_table(training.with_type(fraud.feature_view(txns.where(F.col("step") <= until))), "train", path=os.path.join(path, "train"))
        found = models.fit_medians(train, training.FRAUD_FEATURES)
        train = training.dealt(models.impute(train, found), "txn_id", train.count()).persist(StorageLevel.MEMORY_AND_DISK)
        forest = models.fit_forest(train, training.FRAUD_FEATURES, "isfraud", **(settings or training.FRAUD_FOREST))
        train.unpersist()
        write_table(spark.createDataFrame(list(found.items()), "feature string, median double"), "medians", path=medians)
        # Written last: its success mark says that the model is complete.
        write_table(forest.table(spark), "trees", path=trees)
    return (Trees.from_table(spark.read.parquet(trees)),
            {r.feature: r.median for r in spark.read.parquet(medians).collect()})


def run_scoring(spark: SparkSession, source: str, scorer, sink: str, checkpoint: str, after: int = TRAINED_UNTIL,
                batch_bytes: int = 64 << 30) -> DataFrame:
    """Append the fraud score of each transaction after step ``after`` to ``sink`` once, however late or often it arrives."""
    forest, medians = scorer
    fresh = fraud.feature_view(ledger_stream(spark, source, batch_bytes).where(F.col("step") > after)).dropDuplicates(["txn_id"])
    rows = models.impute(training.with_type(fresh), medians)
    scored = models.score(forest, rows, training.FRAUD_FEATURES, ["txn_id"], "forest").select("txn_id", "score")
    q = scored.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint) \
        .outputMode("append").trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.schema(scored.schema).parquet(sink)


def stream_txn_scoring(spark, folder):
    """Fraud scores of the ledger stream after its first two weeks, by a saved model of those weeks."""
    src = os.path.join(folder, "mobile_txns.parquet")
    sink, ckpt = stream_paths(spark, "stream_txn_scoring", src)
    scorer = saved_scorer(spark, fraud.transactions(spark, folder, "amount", "type", "step", "isFraud"),
                          os.path.join(os.path.dirname(sink), "model"))
    return run_scoring(spark, src, scorer, sink, ckpt)


def stream_paths(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Sink and checkpoint folders of a stream job, kept side by side under the output
    folder and keyed by source, so that a restart resumes the stream it belongs to."""
    import hashlib

    key = f"{name}-{hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]}"
    base = os.path.join(output_dir(spark), "streams", key)
    return os.path.join(base, "data"), os.path.join(base, "checkpoint")


def txn_stream_ingest(spark, folder):
    """Exactly-once, de-duplicated streaming ingest of the ledger."""
    src = os.path.join(folder, "mobile_txns.parquet")
    sink, ckpt = stream_paths(spark, "txn_stream", src)
    return ingest_stream(spark, src, sink, ckpt)


def stream_type_loss(spark, folder):
    """Running per-type counts and money totals from the ledger stream."""
    src = os.path.join(folder, "mobile_txns.parquet")
    sink, ckpt = stream_paths(spark, "stream_type_loss", src)
    agg = type_loss_aggregate(ledger_stream(spark, src))
    out = _complete_to_table(agg, sink, ckpt)
    return out.select("type", "total_transactions", "fraud_count",
                      F.col("total_amount").cast("double"), F.col("total_fraud_amount").cast("double"))


def stream_hourly_fraud(spark, folder):
    """Per-hour fraud counts and rates from the stream, with late arrivals beyond a day dropped."""
    src = os.path.join(folder, "mobile_txns.parquet")
    sink, ckpt = stream_paths(spark, "stream_hourly_fraud", src)
    agg = hourly_fraud_aggregate(ledger_stream(spark, src))
    out = _complete_to_table(agg, sink, ckpt)
    return out.select("step", "total_tx", "fraud_tx",
                      F.try_divide(F.col("fraud_tx").cast("double"), F.col("total_tx")).alias("fraud_rate"),
                      "late_dropped")


def stream_fraud_alerts(spark, folder):
    """Fraud alerts with their transactions, from the streams of scores and of the ledger."""
    scores, txns = (os.path.join(folder, f"{t}.parquet") for t in ("model_scores", "mobile_txns"))
    log, ckpt = stream_paths(spark, "stream_fraud_alerts", txns)
    return write_table(run_alerts(spark, scores, txns, log, ckpt), "alerts", path=os.path.join(os.path.dirname(log), "alerts"))


TXN_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM mobile_txns"

STREAM_TYPE_LOSS_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns)
SELECT type, COUNT(*)::BIGINT AS total_transactions, COUNT(*) FILTER (WHERE isFraud = 1)::BIGINT AS fraud_count,
       SUM(amount::DECIMAL(18,2))::DOUBLE AS total_amount,
       SUM(amount::DECIMAL(18,2)) FILTER (WHERE isFraud = 1)::DOUBLE AS total_fraud_amount
FROM t GROUP BY type
"""

STREAM_HOURLY_FRAUD_SQL = """
WITH t AS (SELECT DISTINCT * FROM mobile_txns),
f AS (SELECT step, isFraud,
             logged_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' + to_hours(step + 24) AS on_time FROM t)
SELECT step, COUNT(*) FILTER (WHERE on_time)::BIGINT AS total_tx,
       COUNT(*) FILTER (WHERE on_time AND isFraud = 1)::BIGINT AS fraud_tx,
       (COUNT(*) FILTER (WHERE on_time AND isFraud = 1))::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE on_time), 0) AS fraud_rate,
       COUNT(*) FILTER (WHERE NOT on_time)::BIGINT AS late_dropped
FROM f GROUP BY step
"""

STREAM_FRAUD_ALERTS_SQL = """
WITH s AS (
  SELECT * FROM model_scores WHERE subject_kind = 'txn' AND model = 'forest' AND score > 0.1 AND NOT isnan(score)
  QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY scored_at, score_id) = 1),
t AS (SELECT DISTINCT txn_id, type, amount, nameOrig, nameDest FROM mobile_txns)
SELECT t.txn_id, s.scored_at AS alerted_at, s.score, t.type, t.amount, t.nameOrig, t.nameDest
FROM t JOIN s ON s.subject_id = t.txn_id
"""
