"""Points scorecard: each value of a row adds points, and the sum gives the probability of the label.

Columns are cut into bins of about equally many rows, a bin counts by its weight of evidence (the log of its
share of positives over its share of negatives), and one logistic regression scales the columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.profiling import long_values
from riskloom.operators.ranking import running_totals

BINS = 10


def evidence(df: DataFrame, columns: Sequence[str], positive: Column, bins: int = BINS) -> DataFrame:
    """One row per column and occurring bin: low, high, rows, positives and woe.

    A value's bin is floor(bins x smaller values / filled values) + 1, so equal values share one; nulls are bin 0.
    Values are counted first, so the ranks run over distinct values only.
    """
    rows = long_values(df.withColumn("_hit", F.coalesce(positive, F.lit(False)).cast("int")), columns, by=["_hit"])
    values = rows.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"), F.sum("_hit").alias("positives"))
    ranked = running_totals(values.where("value IS NOT NULL"), ["column_name"], [F.col("value").asc()], ["rows"])
    filled = ranked.groupBy("column_name").agg(F.max("cum_rows").alias("filled"))
    place = F.floor((F.col("cum_rows") - F.col("rows")) * bins / F.col("filled")).cast("int") + 1
    binned = ranked.join(F.broadcast(filled), "column_name").select("column_name", place.alias("bin"), "value", "rows", "positives")
    missing = values.where("value IS NULL").select("column_name", F.lit(0).alias("bin"), "value", "rows", "positives")
    counts = binned.union(missing).groupBy("column_name", "bin").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    # Every row has one bin in each column, so any column's counts add up to the whole table's.
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("_all"), F.sum("positives").alias("_hits"))
    others = (F.col("rows") - F.col("positives") + 0.5) / (F.col("_all") - F.col("_hits") + 0.5)
    woe = F.log((F.col("positives") + 0.5) / (F.col("_hits") + 0.5) / others)
    return counts.join(F.broadcast(totals), "column_name").select("column_name", "bin", "low", "high", "rows", "positives", woe.alias("woe"))


def looked_up(bins: Sequence, column: str, field: str) -> Column:
    """``field`` of the bin that a row's value of ``column`` falls into; a value between two bins takes the lower one,
    one below all bins the first, and a null without a bin of its own 0."""
    mine = sorted((b for b in bins if b["column_name"] == column), key=lambda b: b["bin"])
    empty = next((b[field] for b in mine if b["bin"] == 0), 0.0)
    filled = [b for b in mine if b["bin"]]
    value = F.col(f"`{column}`").cast("double")
    steps = reduce(lambda e, b: e.when(value >= b["low"], b[field]), reversed(filled[1:]), F.when(value.isNull(), empty))
    return steps.otherwise(filled[0][field] if filled else 0.0)


def scorecard(df: DataFrame, columns: Sequence[str], positive: Column, bins: int = BINS) -> DataFrame:
    """The rows of ``evidence`` with their points, and the row 'base' (bin 0) with the points that every row starts from.

    A row's probability is 1 / (1 + exp(-S)), S = base plus its points.  Without both classes nothing can be
    fitted: bins get no points, and base is the log odds of the table with half a row added to each class.
    """
    card = evidence(df, columns, positive, bins)
    found = card.collect()  # at most bins + 1 rows a column
    label = F.coalesce(positive, F.lit(False)).cast("double")
    first = [b for b in found if b["column_name"] == columns[0]]
    total, hits = sum(b["rows"] for b in first), sum(b["positives"] for b in first)
    if 0 < hits < total:
        data = df.select(label.alias("label"), *[looked_up(found, c, "woe").alias(c) for c in columns])
        data = VectorAssembler(inputCols=list(columns), outputCol="features").transform(data).select("label", "features")
        model = LogisticRegression(maxIter=200, tol=1e-9).fit(data)
        factors, base = dict(zip(columns, model.coefficients.toArray().tolist())), float(model.intercept)
    else:
        odds = df.agg(F.log((F.sum(label) + 0.5) / (F.sum(1 - label) + 0.5))).first()[0]
        factors, base = dict.fromkeys(columns, 0.0), odds or 0.0
    rows = [(b["column_name"], b["bin"], b["low"], b["high"], b["rows"], b["positives"], b["woe"], b["woe"] * factors[b["column_name"]])
            for b in found]
    schema = "column_name string, bin int, low double, high double, rows bigint, positives bigint, woe double, points double"
    return df.sparkSession.createDataFrame([*rows, ("base", 0, None, None, None, None, None, base)], schema)


def predicted(df: DataFrame, card: Sequence, columns: Sequence[str]) -> Column:
    """Probability of the label for each row of ``df`` by the collected rows of a scorecard."""
    base = next(b["points"] for b in card if b["column_name"] == "base")
    total = reduce(lambda a, c: a + looked_up(card, c, "points"), columns, F.lit(base))
    return 1 / (1 + F.exp(-total))
