"""Judge URLs against a list of canonical URLs, in DataFrame operations only.

A listed entry such as ``example.com/de/`` covers its host, all subdomains and every path that
starts with its path.  Each URL is therefore expanded to its host endings and path beginnings.  A
blocked Bloom filter (four bits in one 64-bit word per entry) lets few of these through, so that
only possible hits are shuffled; a hash join on the full text then removes the false ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import salted_join, table

#: Largest number of 64-bit words of the filter, which bounds what is broadcast to about 16 MB.
FILTER_WORDS = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host, path and verdict of each listed entry.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def _word(words: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(words))


def _bits() -> Column:
    """Four of 64 bits, chosen by the hash bits that do not choose the word."""
    bits = [f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(key), {at}) & 63 as int))" for at in (40, 46, 52, 58)]
    return F.expr(" | ".join(bits))


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow", words: int = FILTER_WORDS) -> DataFrame:
    """Verdict of the longest listed entry that covers each url, else ``default``.

    ``listed`` has host, path and verdict; of equally long entries the one with the longer host
    wins, of repeated ones the smallest verdict.  Returns page_id, host, path, rule (host and path of
    the entry, null if none) and verdict for every row of ``pages``, repeated rows included.
    """
    listed = (listed.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
              .select(F.concat("host", "path").alias("key"), F.length("host").alias("host_size"), "verdict",
                      F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_size")))
    # Distinct label counts and path lengths: as many as one URL can have, however long the list is.
    shape = listed.agg(F.sort_array(F.collect_set("labels")).alias("labels"),
                       F.sort_array(F.collect_set("path_size")).alias("sizes")).first()
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not shape["labels"]:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    bloom = listed.groupBy(_word(words).alias("word")).agg(F.bit_or(_bits()).alias("bits"))
    depth = F.size(F.split("host", r"\."))
    ends = F.filter(F.array(*[F.when(depth >= n, F.substring_index("host", ".", -n)) for n in shape["labels"]]), lambda x: x.isNotNull())
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in shape["sizes"]]), lambda x: x.isNotNull())
    tried = urls.withColumn("end", F.explode(ends)).withColumn("key", F.explode(F.transform(starts, lambda x: F.concat("end", x)))).drop("end")
    possible = (tried.withColumn("word", _word(words)).join(F.broadcast(bloom), "word")
                .where(F.col("bits").bitwiseAND(_bits()) == _bits()).select("page_id", "host", "path", "key"))
    found = (salted_join(possible, listed.hint("shuffle_hash"), ["key"])
             .groupBy("page_id", "host", "path")
             .agg(F.max(F.struct(F.length("key").alias("size"), "host_size", F.col("key").alias("rule"), "verdict")).alias("best")))
    found = found.select(F.col("page_id").alias("id"), F.col("host").alias("h"), F.col("path").alias("p"), "best")
    same = urls["page_id"].eqNullSafe(found["id"]) & (urls["host"] == found["h"]) & (urls["path"] == found["p"])
    return urls.join(found, same, "left").select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                                                 F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url by the listed entries."""
    return judge_urls(table(spark, folder, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
