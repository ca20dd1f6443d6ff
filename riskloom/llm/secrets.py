"""Secrets in text, told apart from widely copied examples by who owns them.

Fixed patterns find assignments, access keys and long hexadecimal strings.  Other key-like strings
are candidates only: a value that is spread widely, over owners and over repositories, is an example
that people copy; any other looks like a live credential and is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import salted_join, stored, table

#: Kind, pattern, group that holds the value and its least length, in order of report.
PATTERNS = [
    ("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
KINDS = [*(p[0] for p in PATTERNS), "key"]
#: Key-like: 20 characters or more, with a digit, a capital and a small letter.
KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
MIXED = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Z]*[A-Z])[^a-z]*[a-z]")
#: Owners and repositories that a copied example has at least.  Both are needed: one owner may use a key
#: in many places, and a few copies of a document that holds a key do not make it an example.
OWNERS, REPOSITORIES = 3, 10
FOUND = "array<struct<start:int,kind:int,end:int,value:long>>"


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """Start, kind, end and value hash of each match, in order; key-like strings only outside the others."""
    out = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                out.append((m.start(), kind, m.end(), m[group]))
    taken = sorted((s, e) for s, _, e, _ in out)
    at, reach = 0, 0
    for m in KEY.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= m.start() and MIXED.match(m[0]):
            out.append((m.start(), len(PATTERNS), m.end(), m[0]))
    return [(s, k, e, xxhash.xxh3_64_intdigest(v) - (1 << 63)) for s, k, e, v in sorted(out)]


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, repository: str = "text", owner: str = "source") -> DataFrame:
    """Secrets of each whole text, with how its values are shared over the corpus.

    Returns one row per input row: doc_id, n_assign, n_access, n_hex, base_sha256 (hash of the spans
    of the fixed patterns), spans (all, as kind:start:end in code points) and n_live, n_copied: spans
    whose value is not, or is, widely copied.  By default each distinct text is a repository, so copies of a
    document count once.  A null text is empty; a null owner is an owner of its own.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [candidates(t or "") for t in batch.pop("text")]
            yield batch.assign(found=[[dict(zip(("start", "kind", "end", "value"), f)) for f in row] for row in found])

    read = docs.select("doc_id", F.xxhash64(repository).alias("repository"), F.xxhash64(owner).alias("owner"), "text")
    rows = read.mapInPandas(scan, f"doc_id long, repository long, owner long, found {FOUND}")
    # The stored table fixes a number for each row, so repeated and null ids stay apart.
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = rows.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("span"))
    each = each.withColumn("value", F.col("span.value"))
    spread = each.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    judged = salted_join(each.select("row", "span", "value"), spread, ["value"])
    live = (F.col("owners") < OWNERS) | (F.col("repositories") < REPOSITORIES)
    per_row = judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(live | (F.col("span.kind") < len(PATTERNS)), F.col("span")))).alias("spans"),
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"))
    out = rows.select("row", "doc_id", "found").join(per_row, "row", "left")
    base = F.filter("found", lambda s: s["kind"] < len(PATTERNS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return out.select("doc_id", *(count(k).alias(f"n_{KINDS[k]}") for k in range(len(PATTERNS))),
                      F.sha2(_listed(base), 256).alias("base_sha256"), F.coalesce(_listed(F.col("spans")), F.lit("")).alias("spans"),
                      F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; its source is the owner, each distinct text a repository."""
    return find_secrets(table(spark, folder, "documents"))
