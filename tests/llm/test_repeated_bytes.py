import hashlib
import random
from collections import Counter

import numpy as np

from riskloom.llm.repeated_bytes import document_byte_repeats, repeated_starts, without_repeated_bytes
from tests.llm.rows import documents, odd_texts, words


def brute(texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen, out = Counter(hash(d[k:k + 400]) for d in raw.values() for k in range(len(d) - 399)), {}
    for i, d in raw.items():
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 399):
            if seen[hash(d[k:k + 400])] > 1:
                gone[k:k + 400] = True
        spans = int((gone[1:] < gone[:-1]).sum())
        out[i] = (len(d), int(gone.sum()), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest())
    return out


def test_repeated_starts():
    rng = random.Random(6)
    for alphabet, n, least in ((2, 300, 9), (4, 500, 5), (1, 40, 7), (26, 200, 1)):
        s = [rng.randrange(1, alphabet + 1) for _ in range(n)]
        s += s[10:40] + [0]
        runs = Counter(tuple(s[i:i + least]) for i in range(len(s) - least + 1))
        expected = [i + least <= len(s) and runs[tuple(s[i:i + least])] > 1 for i in range(len(s))]
        assert repeated_starts(np.array(s), least).tolist() == expected


def test_edited_and_shared_text(spark):
    rng = random.Random(9)
    texts = [t for t in odd_texts() if len(t or "") < 60_000] + ["ab" * 500, "é" * 200, "é" * 199 + "x", "é" * 300]
    passage = " ".join(words(rng, 300))
    texts += [f"{rng.random()}{passage[:size]}{rng.random()}" for size in (380, 400, 401, 700, 900) for _ in range(3)]
    base = " ".join(words(rng, 500))
    for _ in range(12):
        at = rng.randrange(len(base))
        texts.append(base[:at] + f"<{rng.random()}>" + base[at:])
    expected = brute(dict(enumerate(texts)))
    docs = documents(spark, texts)
    for crowd in (20_000, 3):
        assert {r.doc_id: tuple(r)[1:] for r in without_repeated_bytes(docs, pieces=20, crowd=crowd).collect()} == expected
    assert without_repeated_bytes(docs.limit(0)).count() == 0


def test_matches_end_with_their_text(spark):
    """Passages that start one text, end another and stand inside a third, with all texts in one bin.

    With two letters, the byte before a passage is often also the last one of some other text.
    """
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("ab", k=n))
    texts = []
    for _ in range(20):
        passage = letters(700)
        texts += [passage + letters(300), letters(300) + passage, letters(300) + passage + letters(300)]
    got = {r.doc_id: tuple(r)[1:] for r in without_repeated_bytes(documents(spark, texts)).collect()}
    assert got == brute(dict(enumerate(texts)))


def test_real_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: tuple(r)[1:] for r in document_byte_repeats(spark, f"{data_root}/odd").collect()}
    assert got == brute({r.doc_id: r.text for r in docs.collect()})
