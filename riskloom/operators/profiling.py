"""Table profiling: schema and nulls, descriptive statistics, correlations,
histograms, box-plot statistics, group means, contingency shares, duplicates.

Wide statistics are one aggregate over all columns followed by an unpivot,
never one pass per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.quantiles import exact_percentiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def table_info(df: DataFrame) -> DataFrame:
    """Row count, and each column's type name, filled and missing counts and missing %."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                              F.col(f"_nn{i}").alias("non_null")) for i, c in enumerate(cols)])
    out = agg.select(F.col("_rows").alias("rows"), F.inline(rows))
    return out.select("column_name", "data_type", "rows", "non_null",
                      (F.col("rows") - F.col("non_null")).alias("nulls"),
                      F.try_divide((F.col("rows") - F.col("non_null")) * 100.0, F.col("rows")).alias("null_pct"))


def long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                name: str = "column_name") -> DataFrame:
    """Unpivot ``cols`` into (by..., column_name, value double)."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("double").alias("value"))
                      for c in cols])
    return df.select(*by, F.inline(pairs))


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), approx: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column's non-null values.

    Exact quartiles use the distributed rank-based percentile; ``approx``
    uses ``percentile_approx`` (rank error about 1/accuracy), a single
    aggregate suited to cluster scale.
    """
    by = list(by)
    longv = long_values(df, cols, by)
    keys = by + ["column_name"]
    stats = longv.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        *([F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")] if approx else []))
    if approx:
        q = stats.select(*keys, "count", "mean", "std", "min",
                         F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                         F.col("_q")[2].alias("p75"), "max")
        return q
    pct = exact_percentiles(longv, keys, "value", QUARTILES)
    return stats.join(pct, keys, "left").select(*keys, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, each over rows where both are present.

    One aggregate of pairwise moments (k(k+1)/2 pairs). r is NULL when fewer
    than 2 rows or either side is constant over the pair's rows.
    """
    aggs = []
    idx = {}
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            cx, cy = F.col(f"`{x}`").cast("double"), F.col(f"`{y}`").cast("double")
            k = f"{i}_{j}"
            idx[(x, y)] = idx[(y, x)] = k
            aggs += [F.regr_count(cy, cx).alias(f"n_{k}"), F.regr_sxy(cy, cx).alias(f"sxy_{k}"),
                     F.regr_sxx(cy, cx).alias(f"sxx_{k}"), F.regr_syy(cy, cx).alias(f"syy_{k}")]
    a = df.agg(*aggs)
    rows = []
    for x in cols:
        for y in cols:
            k = idx[(x, y)]
            den = F.sqrt(F.col(f"sxx_{k}") * F.col(f"syy_{k}"))
            r = F.when((F.col(f"n_{k}") >= 2) & (den > 0),
                       F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"sxy_{k}") / den)))
            rows.append(F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"),
                                 F.col(f"n_{k}").cast("long").alias("n"), r.alias("r")))
    return a.select(F.inline(F.array(*rows)))


def _bin_index(v, lo, w, bins: int):
    """Bin of v for equal-width bins [lo + i w, lo + (i+1) w); the last bin includes hi.

    The float estimate is corrected against the bin's own edges so a value
    sitting on an edge lands where the edge formula says.
    """
    i = F.floor((v - lo) / w).cast("int")
    i = F.when(v < lo + i * w, i - 1).when(v >= lo + (i + 1) * w, i + 1).otherwise(i)
    return F.least(F.greatest(i, F.lit(0)), F.lit(bins - 1))


def histogram(longv: DataFrame, keys: Sequence[str], bins: int, with_totals: bool = False) -> DataFrame:
    """Equal-width histogram of ``value`` per key group, every bin present even when empty.

    Each group spans its own [min, max] (min +/- 0.5 when constant). The
    per-group ranges are a small aggregate joined back by broadcast; counts are
    one grouped aggregate with a map-side partial step.
    """
    keys = list(keys)
    v = longv.filter(F.col("value").isNotNull())
    rng = v.groupBy(*keys).agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"),
                               F.count(F.lit(1)).alias("_n"))
    rng = rng.select(*keys, "_n",
                     F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                     F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    counts = v.join(F.broadcast(rng), keys).groupBy(
        *keys, _bin_index(F.col("value"), F.col("_lo"), F.col("_w"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = rng.select(*keys, "_lo", "_w", "_n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, keys + ["bin"], "left").select(
        *keys, "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        *(["_n", "_w"] if with_totals else []))
    return out


def box_stats(df: DataFrame, cols: Sequence[str], by: str, by_out: str = "label") -> DataFrame:
    """Quartiles per (column, class); whiskers at the furthest values within 1.5 IQR
    of the box, and the count of values beyond them."""
    longv = long_values(df, cols, [F.col(by).alias(by_out)]).filter(F.col("value").isNotNull())
    keys = ["column_name", by_out]
    q = exact_percentiles(longv, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("_lf", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_uf", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    j = longv.join(F.broadcast(q), keys)
    w = j.groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("upper_whisker"))
    j2 = longv.join(F.broadcast(w), keys).groupBy(*keys).agg(
        F.count_if((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker")))
        .cast("long").alias("beyond"))
    return q.join(w, keys).join(j2, keys).select(
        "column_name", by_out, "q1", "median", "q3", "lower_whisker", "upper_whisker", "beyond")


def group_means(df: DataFrame, cols: Sequence[str], by: str, by_out: str = "label") -> DataFrame:
    """Mean and non-null count of every column for each class."""
    longv = long_values(df, cols, [F.col(by).alias(by_out)])
    return longv.groupBy(by_out, "column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"))


def crosstab_share(df: DataFrame, row, col, row_name: str, col_name: str) -> DataFrame:
    """Contingency counts of two boolean conditions; each row value's shares sum to 1.
    Every column value (true, false) appears for each row value that occurs."""
    g = df.groupBy(row.alias(row_name), col.alias(col_name)).agg(F.count(F.lit(1)).alias("rows"))
    rows_present = g.groupBy(row_name).agg(F.sum("rows").alias("_tot"))
    full = rows_present.select(row_name, "_tot", F.explode(F.array(F.lit(True), F.lit(False))).alias(col_name))
    j = full.join(g, [row_name, col_name], "left")
    return j.select(row_name, col_name, F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                    (F.coalesce(F.col("rows"), F.lit(0)) / F.col("_tot")).alias("share"))


def duplicate_rows(df: DataFrame, cols: Sequence[str], min_count: int = 2) -> DataFrame:
    """Groups of complete rows equal in ``cols`` occurring at least ``min_count`` times."""
    return df.dropna(subset=list(cols)).groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") >= min_count)


def value_counts(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Frequency of each non-null value, largest first."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out)) \
        .orderBy(F.desc(out), F.col(col))
