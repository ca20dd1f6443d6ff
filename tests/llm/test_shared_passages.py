import hashlib
import random
import re

from riskloom.llm.shared_passages import document_passages, without_shared_passages
from tests.llm.rows import documents, odd_texts, words


def brute(texts):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    seen, out = {}, {}
    for i in sorted(split):
        for k in range(len(split[i]) - 49):
            seen.setdefault(tuple(split[i][k:k + 50]), i)
    for i, w in split.items():
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if seen[tuple(w[k:k + 50])] < i:
                gone[k:k + 50] = [True] * 50
        kept = [x for x, g in zip(w, gone) if not g]
        out[i] = (len(w), sum(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    return out


def test_edited_and_shared_text(spark):
    rng = random.Random(4)
    texts = [t for t in odd_texts() if len(t or "") < 60_000] + ["a b " * 200, "a b " * 90, "a " * 49, "a " * 50, "a " * 50]
    passage = words(rng, 120)
    for size in (30, 49, 50, 51, 99, 120):
        texts += [" ".join(words(rng, 40) + passage[:size] + words(rng, 40)) for _ in range(4)]
    base = words(rng, 400)
    for _ in range(12):
        copy = list(base)
        copy[rng.randrange(400)] = f"edit{rng.random()}"
        texts.append("\n".join(copy))
    got = {r.doc_id: tuple(r)[1:] for r in without_shared_passages(documents(spark, texts)).collect()}
    assert got == brute(dict(enumerate(texts)))
    assert without_shared_passages(documents(spark, ["x"]).limit(0)).count() == 0


def test_real_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: tuple(r)[1:] for r in document_passages(spark, f"{data_root}/odd").collect()}
    assert got == brute({r.doc_id: r.text for r in docs.collect()})
