"""Exact continuous percentiles from counts per distinct value.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
task's memory. Here equal values are first counted, with a map-side partial
step, so a value that most rows share is one row. Running counts over the
sorted values say which ranks each value holds, and only the values at the few
ranks that the percentiles need are picked out by a broadcast join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import running_totals


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str,
                      qs: Mapping[str, float]) -> DataFrame:
    """One row per group with ``value``'s continuous percentile for each named q:
    the value at zero-based position q x (m - 1) of the sorted non-null values,
    linearly interpolated. Groups with no non-null values are absent. Decimal
    values are interpolated in exact decimal arithmetic; others as doubles."""
    by = list(by) or ["_all"]
    src = df if by != ["_all"] else df.withColumn("_all", F.lit(1))
    vtype = dict(src.dtypes)[value]
    exact_decimal = vtype.startswith("decimal")
    v = F.col(value) if exact_decimal else F.col(value).cast("double")
    vals = src.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull())
    counted = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # A value holds the ranks from _below + 1 to cum__c of its group.
    ranked = running_totals(counted, by, [F.col("_v").asc()], ["_c"]).withColumn("_below", F.col("cum__c") - F.col("_c"))
    counts = ranked.groupBy(*by).agg(F.sum("_c").alias("_m"))
    pos = F.col("q")["at"] * (F.col("_m") - 1)
    wanted = counts.withColumn("q", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(float(q)).alias("at")) for name, q in qs.items()]))).select(
        *[F.col(b).alias(f"_w_{b}") for b in by], F.col("q")["name"].alias("q"), (pos - F.floor(pos)).alias("frac"),
        (F.floor(pos) + 1).alias("lo"), (F.ceil(pos) + 1).alias("hi"))

    def holds(rank):
        return (F.col(rank) > F.col("_below")) & (F.col(rank) <= F.col("cum__c"))

    same = [F.col(b).eqNullSafe(F.col(f"_w_{b}")) for b in by]
    picked = ranked.join(F.broadcast(wanted), [*same, holds("lo") | holds("hi")], "inner")
    ends = picked.groupBy(*by, "q").agg(
        F.max(F.when(holds("lo"), F.col("_v"))).alias("v_lo"), F.max(F.when(holds("hi"), F.col("_v"))).alias("v_hi"),
        F.first("frac").alias("frac"))
    # For decimal inputs the fraction is cut to 10 places (removing float noise
    # of q x (m - 1)) and the interpolation stays exact.
    frac = F.round(F.col("frac"), 10).cast("decimal(20,10)") if exact_decimal else F.col("frac")
    value_at = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac
    out = ends.groupBy(*by).pivot("q", list(qs)).agg(F.first(value_at))
    return out if by != ["_all"] else out.drop("_all")
