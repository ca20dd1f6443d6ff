import random

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm.language import document_languages, identify_language, parser, phrases, suffix_automaton
from tests.llm.rows import documents, odd_texts


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang", F.length("text").alias("size"))
    rows = document_languages(spark, f"{data_root}/sf0.1")
    held = rows.where("held_out").join(docs, "doc_id").toPandas()
    assert rows.count() == docs.count() and held.score.between(0, 1).all()
    assert (held.lang == held.lang_pred).mean() > 0.97


def test_phrases_match_a_plain_parse():
    rng = random.Random(2)
    known = ("".join(rng.choice("abc ") for _ in range(200)), "".join(rng.choice("abd ") for _ in range(300)))
    texts = ["", "!", "abcabd", "zzz", "".join(rng.choice("abcd") for _ in range(400))]
    counts, _ = phrases(texts, known)
    for text, row in zip(texts, counts):
        for k, reference in enumerate(" ".join(r.split()) + " " * r.endswith(" ") for r in known):
            n = at = 0
            while at < len(text) and any(c.isalpha() for c in text):
                end = at + 1
                while end < len(text) and text[at:end + 1] in reference:
                    end += 1
                n, at = n + 1, end
            assert row[k] == n, (text, k)


def test_odd_texts(spark):
    texts = odd_texts() + ["der die das und"] * 20 + ["the and of that"] * 20 + ["12 34"]
    docs = documents(spark, texts, langs=[None] * 10 + ["de"] * 20 + ["en"] * 20 + ["en"])
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, F.lit(True)).collect()}
    assert len(got) == len(texts) and {got[0], got[1], got[2], got[50]} == {("und", 0.0)}
    assert got[10][0] == "de" and got[30][0] == "en"
    assert {r.lang_pred for r in identify_language(docs, F.lit(False)).collect()} == {"und"}
    assert identify_language(docs.limit(0), F.lit(True)).count() == 0


def test_automaton_holds_all_substrings():
    text = [1, 2, 1, 1, 3, 2, 1]
    step = suffix_automaton(text)
    state = 0
    for c in text[2:6]:
        state = step[state, c]
        assert state
    assert not step[state, 3] and np.count_nonzero(step[0]) == 3
