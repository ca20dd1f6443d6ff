"""Small tables for the corpus tests.  All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"
SPACES = " \t\n\x0b\x0c\r"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, sources=None, langs=None):
    """A documents table whose column ``size`` clashes with names that operators use inside."""
    rows = [(i, t, (langs or ["en"] * len(texts))[i], (sources or ["a"] * len(texts))[i], len(t or ""), 7)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts(seed=3):
    """Null, empty, blank, one-word, repeated, very long and non-Latin texts."""
    rng = random.Random(seed)
    long = " ".join(words(rng, 30_000))
    return [None, "", " \n\t", "one", "one", "Ünïcode 𝒳 текст", long, long + " end", "a\u00a0b c", "x" * 50_000]
