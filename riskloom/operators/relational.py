"""Generic relational helpers: de-duplication, latest row per key, lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key for tables whose rows sharing the key are identical copies.

    Because copies are identical, a ``distinct`` over the (already pruned)
    columns is the same as keeping one row per key, and it plans as a hash
    aggregate, where ``dropDuplicates`` needs a sort-based one for string
    columns. Clustering on the key first lets later joins and aggregates on
    that key reuse the partitioning instead of shuffling again.
    """
    return df.repartition(*keys).distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """For each key, the ``values`` of the row with the largest ``order`` tuple.

    ``max_by`` over a struct keeps it one hash aggregate (partial + final); no
    window sorts a whole key group.
    """
    pick = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    best = F.max(F.struct(*[F.col(o) for o in order]))
    out = df.groupBy(*keys).agg(pick.alias("_v"), best.alias("_o"))
    return out.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values],
                      *[F.col(f"_o.{o}").alias(o) for o in order if o not in values])


def enrich(df: DataFrame, dim: DataFrame, key: str, dim_key: str,
           fields: dict[str, str]) -> DataFrame:
    """Left lookup of ``fields`` (output name -> dim column) by id; a missing id gives NULLs."""
    d = dim.select(F.col(dim_key).alias("_k"), *[F.col(src).alias(out) for out, src in fields.items()])
    return df.join(d.dropDuplicates(["_k"]), F.col(key) == F.col("_k"), "left").drop("_k")


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the column's maximum, ties included."""
    top = df.agg(F.max(col).alias("_m"))
    return df.join(F.broadcast(top), F.col(col) == F.col("_m"), "left_semi")


def pattern_counts(df: DataFrame, patterns: dict[str, Column]) -> DataFrame:
    """One row of named counts, one per predicate, in a single scan."""
    return df.agg(*[F.count_if(p).cast("long").alias(name) for name, p in patterns.items()])


def unwrap_singletons(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose list columns each hold exactly one element, and replace
    each list by that element."""
    keep = None
    for c in cols:
        cond = F.size(F.col(c)) == 1
        keep = cond if keep is None else keep & cond
    out = df.filter(keep)
    return out.select(*[F.get(F.col(c), 0).alias(c) if c in cols else F.col(f"`{c}`") for c in out.columns])


def normalize_names(df: DataFrame) -> DataFrame:
    """Spaces in column names become underscores; a resulting name clash is an error."""
    names = [c.replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {names}")
    return df.toDF(*names)


def head_tail(df: DataFrame, n: int, order_by: Sequence[str], side: str = "head") -> DataFrame:
    """First or last ``n`` rows in an explicit column order (planned as a top-k, not a
    full sort); 'tail' takes the first rows of the reversed order."""
    order = [F.col(o).desc() if side == "tail" else F.col(o).asc() for o in order_by]
    return df.orderBy(*order).limit(n)
