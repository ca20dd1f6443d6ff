import random

import numpy as np

from riskloom.llm.decontamination import document_leaks, leaked_items, tiled
from tests.llm.rows import documents, odd_texts, words


def brute_tiles(item, text, least):
    """Greedy tiling by trying every pair of places."""
    used, taken, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in used and j + n not in taken:
                    n += 1
                best = min(best, (-n, i, j))
        n, i, j = -best[0], *best[1:]
        if n < least:
            return total
        used |= set(range(i, i + n))
        taken |= set(range(j, j + n))
        total += n


def test_tiles_match_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        item = np.array([rng.randrange(4) for _ in range(25)], np.uint64)
        text = np.array([rng.randrange(4) for _ in range(40)], np.uint64)
        assert tiled(item, text, 3) == brute_tiles(item.tolist(), text.tolist(), 3)


def test_reordered_passages(spark):
    rng = random.Random(7)
    items = [words(rng, 40, 10_000) for _ in range(5)]
    clean = odd_texts() + [" ".join(words(rng, 60, 10_000) + items[0][:12]) for _ in range(3)]
    leaks = [" ".join(words(rng, 30) + it[20:] + ["between"] + it[:20]).upper() + "!" for it in items]
    known = spark.createDataFrame([(i, ", ".join(it)) for i, it in enumerate(items)] + [(7, None), (8, "too short")], "item_id long, text string")
    docs = documents(spark, clean + leaks)
    got = {r.doc_id: r for r in leaked_items(docs, known).collect()}
    assert len(got) == len(clean) + len(leaks)
    assert [i for i, r in sorted(got.items()) if r.contaminated] == list(range(len(clean), len(got)))
    assert [got[len(clean) + k].item_id for k in range(5)] == list(range(5))
    assert not any(r.contaminated for r in leaked_items(docs, known.limit(0)).collect())
    assert leaked_items(docs.limit(0), known).count() == 0


def test_real_documents_hold_whole_items(spark, data_root):
    folder = f"{data_root}/sf0.01"
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    whole = {i for i, t in texts.items() if any(x in t for x in items)}
    found = {r.doc_id for r in document_leaks(spark, folder).collect() if r.contaminated}
    assert whole and whole <= found and len(found) < len(texts) / 20
