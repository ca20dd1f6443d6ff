"""Group spelling variants: rare words one letter away from a much more frequent one.

Words that differ by one letter share their first or their second half, so words meet in blocks by halves.  In
a block a bit-sliced index has, for each place and letter, the set of words with that letter there, as the bits
of one number.  A word is matched letter by letter against all words of the block at once: one set has those
without an error so far, three have those with one, by how the places are shifted since (0 after a replaced
letter, one to either side after an extra or a missing one).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = r"[a-zÀ-ÿ]"
#: Least letters of a word and least occurrences, and how much more frequent the form of a variant is.
LETTERS_LEAST, TIMES, RATIO = 7, 2, 10
#: Words of one index; larger blocks get several, and all words of the block visit each.
INDEXED = 4096


def word_counts(docs: DataFrame, letters: int = LETTERS_LEAST, times: int = TIMES) -> DataFrame:
    """Words (word, n) of all texts: runs of Latin letters, A-Z as a-z, of ``letters`` letters and ``times`` uses at least."""
    text = F.translate("text", CAPITALS, CAPITALS.lower())
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{letters},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


class PositionIndex:
    """Bit ``i`` of each set stands for ``words[i]``."""

    def __init__(self, words: list[str]):
        self.letters, self.sizes, self.all = defaultdict(int), defaultdict(int), (1 << len(words)) - 1
        for i, word in enumerate(words):
            self.sizes[len(word)] |= 1 << i
            for place, letter in enumerate(word):
                self.letters[place, letter] |= 1 << i

    def near(self, word: str, half: int = 0) -> tuple[int, int, int, int]:
        """Sets of the words one replaced letter, one letter less and one letter more away, and of those
        that share the first ``half`` letters."""
        having, exact = self.letters.get, self.all
        shared, replaced, less, more = exact, 0, 0, 0
        for i, letter in enumerate(word):
            if i == half:
                shared = exact
            here = having((i, letter), 0)
            more = (more | exact) & having((i + 1, letter), 0)
            less = less & having((i - 1, letter), 0) | exact
            replaced = replaced & here | exact
            exact &= here
        size = len(word)
        return (replaced & ~exact & self.sizes.get(size, 0), less & self.sizes.get(size - 1, 0),
                (more | exact) & self.sizes.get(size + 1, 0), shared)


def _answers(words: Iterator[tuple[str, int]], index: PositionIndex, indexed: list, low: int, head: bool) -> Iterator[tuple]:
    """Word, number of near words and the first of them, for the words with any."""
    for word, _ in words:
        if len(word) > low and low not in index.sizes:
            continue
        replaced, less, more, shared = index.near(word, low // 2)
        met = replaced | more if len(word) == low else less
        if not head:
            met &= ~shared  # those meet in the block of their first half
        if met:
            yield word, met.bit_count(), *indexed[(met & -met).bit_length() - 1]


def _matched(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Answers for all words of each block.  Rows come sorted by block and part, the words to index first, the most
    frequent of them leading, so the lowest bit of a set is its most frequent word."""
    for (low, head, _, _), members in groupby(rows, key=lambda r: r[:4]):
        indexed, index = [], None
        for *_, is_indexed, word, n in members:
            if is_indexed:
                indexed.append((word, n))
                continue
            index = index or PositionIndex([w for w, _ in indexed])
            yield from _answers([(word, n)], index, indexed, low, head)
        if index or len(indexed) > 1:
            yield from _answers(indexed, index or PositionIndex([w for w, _ in indexed]), indexed, low, head)


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = chain.from_iterable(b.itertuples(index=False, name=None) for b in batches)
    for answers in batched(_matched(rows), 10_000):
        yield pd.DataFrame(answers, columns=["word", "n_near", "near", "near_n"])


def near_words(words: DataFrame, indexed: int = INDEXED) -> DataFrame:
    """For each word (word, n) with near ones: how many (n_near), and the most frequent, then smallest of them (near, near_n).

    Two words are near when one inserted, deleted or replaced letter makes them equal.
    """
    # Pairs are kept by the length of the shorter word, ``low``; a word is the shorter or the longer one.
    size = F.length("word")
    sided = words.withColumn("low", F.explode(F.array(size, size - 1))).withColumn("head", F.explode(F.array(F.lit(True), F.lit(False))))
    half = F.floor(F.col("low") / 2).cast("int")
    part = F.when(F.col("head"), F.substr("word", F.lit(1), half)).otherwise(F.substr("word", size - F.col("low") + half + 1))
    sided = sided.where("low > 0").withColumn("half", part)
    block = ["low", "head", "half"]
    # At most one row here for every ``indexed`` words.
    large = sided.groupBy(*block).count().where(F.col("count") > indexed).select(*block, F.ceil(F.col("count") / indexed).cast("int").alias("parts"))
    dealt = sided.join(large, block, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select(*block, "part", (F.pmod(F.xxhash64("word"), "parts") == F.col("part")).alias("indexed"), "word", "n")
    met = dealt.repartition(*block, "part").sortWithinPartitions(*block, "part", F.desc("indexed"), F.desc("n"), "word").mapInPandas(
        _neighbours, "word string, n_near long, near string, near_n long")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Form and root of each word (word, n; each word once).

    The form of a word is its most frequent near word (the smallest of equally frequent ones) if that is at least
    ``ratio`` times as frequent, else null.  The root is reached by following forms to the last; a word without
    a form is its own.  Returns word, form, root, n, n_near and form_n for every word; no words give no rows.
    """
    words = stored(words.select("word", "n"), "words")
    near = stored(words.join(near_words(words), "word", "left"), "near-words")
    forms = near.where(F.col("near_n") >= ratio * F.col("n")).select("word", F.col("near").alias("form"), F.col("near_n").alias("form_n"))
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    # Forms grow in frequency, so chains end; each round doubles the steps taken.
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left")
        if moved.where("next IS NOT NULL").isEmpty():
            break
        roots = stored(moved.select("word", F.coalesce("next", "root").alias("root")), "roots")
    return near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near")).join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
