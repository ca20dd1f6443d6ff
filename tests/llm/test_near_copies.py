import random
import re
from itertools import combinations

import pytest

from riskloom.llm.near_copies import components, document_near_copies, near_copies
from tests.llm.rows import documents, odd_texts, words


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        low, high = sorted((len(sets[a]), len(sets[b])))
        if low and 100 * low >= 75 * high and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            one, other = sorted((root(a), root(b)))
            parent[other] = one
    return {i: (len(sets[i]), root(i), root(i) == i) for i in texts}


def test_edited_copies(spark):
    """Groups of copies with random edits, so that many pairs lie near the threshold."""
    rng = random.Random(8)
    texts = odd_texts()
    for group in range(12):
        base = words(rng, rng.choice((3, 6, 40, 200)))
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
            texts.append(rng.choice((" ", "\n")).join(copy) if group % 2 else " ".join(copy).upper())
    rng.shuffle(texts)
    got = {r.doc_id: tuple(r)[1:] for r in near_copies(documents(spark, texts)).collect()}
    assert got == brute(dict(enumerate(texts)))


def test_pairs_among_similar_strangers(spark):
    """Pairs near the threshold whose buckets are full of texts that share a long notice but are no copies."""
    rng = random.Random(5)
    notice, texts = words(rng, 290, 10**6), []
    for _ in range(60):
        own = words(rng, 12, 10**6)
        for _ in range(2):
            texts.append(" ".join(notice + own + words(rng, 40, 10**6)))
    expected = brute(dict(enumerate(texts)))
    assert sum(not kept for _, _, kept in expected.values()) == 60
    got = {r.doc_id: tuple(r)[1:] for r in near_copies(documents(spark, texts)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_real_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in document_near_copies(spark, f"{data_root}/{folder}").collect()}
    assert got == brute({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})


def test_components_of_a_chain_and_empty_table(spark):
    order = list(range(100))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:])] + [(200, 201), (201, 200)], "doc long, centre long")
    got = {r.doc: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(100)} | {200: 200, 201: 200}
    assert near_copies(documents(spark, ["x"]).limit(0)).count() == 0
