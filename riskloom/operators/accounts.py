"""Accounts over time and in networks: recent history without looking ahead, and connected groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scalars import as_money
from riskloom.session import work_dir


def sender_changes(df: DataFrame, steps: int) -> DataFrame:
    """How the number of distinct recent senders of an account changes: account, step, senders (up or down).

    A sender counts from the step after it sent until ``steps`` steps later, or until it sends again, when the
    new row takes over.  So senders are never listed per step, however many a busy account has.
    """
    following = F.lead("step").over(Window.partitionBy("account", "nameOrig").orderBy("step"))
    sent = df.select(F.col("nameDest").alias("account"), "nameOrig", "step").distinct().withColumn("following", following)
    last = F.least(F.col("step") + steps, "following")
    change = F.explode(F.array(F.struct((F.col("step") + 1).alias("at"), F.lit(1).alias("senders")),
                               F.struct((last + 1).alias("at"), F.lit(-1).alias("senders"))))
    return sent.select("account", change.alias("c")).select("account", F.col("c.at").alias("step"), F.col("c.senders").alias("senders"))


def account_history(df: DataFrame, steps: int = 24) -> DataFrame:
    """What each account (account, step) had received and sent in the ``steps`` steps before a step.

    Returns in_count, in_amount, in_senders, out_count, out_amount and last_step (the latest earlier step with
    any activity).  The ledger is first reduced to one row per account and step, so the windows of a busy
    account are no longer than the number of steps.
    """
    money = F.sum(as_money("amount"))
    received = df.groupBy(F.col("nameDest").alias("account"), "step").agg(F.count("*").alias("in_n"), money.alias("in_sum"))
    sent = df.groupBy(F.col("nameOrig").alias("account"), "step").agg(F.count("*").alias("out_n"), money.alias("out_sum"))
    changes = sender_changes(df, steps).groupBy("account", "step").agg(F.sum("senders").alias("senders"))
    moves = received.unionByName(sent, allowMissingColumns=True).unionByName(changes, allowMissingColumns=True)
    moves = moves.groupBy("account", "step").agg(*[F.sum(c).alias(c) for c in ("in_n", "in_sum", "out_n", "out_sum", "senders")])
    order = Window.partitionBy("account").orderBy("step")
    recent, before = order.rangeBetween(-steps, -1), order.rowsBetween(Window.unboundedPreceding, -1)
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    active = F.when(F.col("in_n").isNotNull() | F.col("out_n").isNotNull(), F.col("step"))

    def past(column):
        return F.coalesce(F.sum(column).over(recent), F.lit(0))

    return moves.select(
        "account", "step", past("in_n").alias("in_count"), past("in_sum").alias("in_amount"),
        F.coalesce(F.sum("senders").over(until), F.lit(0)).alias("in_senders"),
        past("out_n").alias("out_count"), past("out_sum").alias("out_amount"), F.last(active, ignorenulls=True).over(before).alias("last_step"))


def connected(links: DataFrame, cut: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint()) -> DataFrame:
    """Groups of accounts (columns a, b of ``links``) that reach each other: account, group (its smallest account).

    Each round every node joins the one at most two links away that comes first in a random order, and the links
    between the joined nodes go on.  That settles a hub with all its neighbours at once and removes a fixed share
    of any chain, so chains of any length take few rounds; nodes with very many links are only ever aggregated and joined, never listed.
    ``cut`` saves what a round leaves, so that the next one starts from files.
    """
    work_dir(links.sparkSession, "groups")
    links = cut(links.union(links.select("b", "a")).distinct())
    members = links.select(F.col("a").alias("account"), F.col("a").alias("node")).distinct()
    turn = 0
    links = links.where("a != b")
    while not links.isEmpty():
        turn += 1

        def rank(name, seed=turn):
            return F.struct(F.xxhash64(name, F.lit(seed)).alias("rank"), F.col(name).alias("node"))

        first = links.groupBy("a").agg(F.min(rank("b")).alias("best")).select(F.col("a").alias("b"), F.least("best", rank("a")).alias("best"))
        first = cut(links.join(first, "b").groupBy("a").agg(F.min("best")["node"].alias("joined")))
        members = cut(members.join(first.withColumnRenamed("a", "node"), "node", "left").select(
            "account", F.coalesce("joined", "node").alias("node")))
        links = cut(links.join(first, "a").select("b", F.col("joined").alias("one")).join(
            first.withColumnRenamed("a", "b"), "b").select(F.col("one").alias("a"), F.col("joined").alias("b"))
            .where("a != b").distinct())
    names = members.groupBy("node").agg(F.min("account").alias("group"))
    return members.join(names, "node").select("account", "group")


def fraud_links(df: DataFrame) -> DataFrame:
    """Links a, b between accounts: frauds, and whatever a fraud's recipient sends at the same or a later step."""
    fraud = df.where("isFraud = 1")
    since = fraud.groupBy(F.col("nameDest").alias("nameOrig")).agg(F.min("step").alias("since"))
    onward = df.join(since, "nameOrig").where("step >= since")
    ends = [F.col("nameOrig").alias("a"), F.col("nameDest").alias("b")]
    return fraud.select(*ends).union(onward.select(*ends))
