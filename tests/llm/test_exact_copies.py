import hashlib
from collections import defaultdict

from riskloom.llm.exact_copies import document_copies, exact_copies
from tests.llm.rows import SPACES, documents, odd_texts


def brute(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups["".join(c for c in t or "" if c not in SPACES)].append(i)
    out = {}
    for content, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            out[i] = (keep, len(ids), i == keep, hashlib.sha256(content.encode()).hexdigest())
    return out


def test_matches_brute_force(spark):
    texts = odd_texts() + ["same text"] * 60 + ["same  text", "sametext", "Same text", "same text\u00a0"]
    got = exact_copies(documents(spark, texts), salts=4).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == brute(texts) and len(got) == len(texts)


def test_empty_table_and_real_table(spark, data_root):
    assert exact_copies(documents(spark, ["x"]).limit(0)).count() == 0
    folder = f"{data_root}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    ids = sorted(texts)
    expected = brute([texts[i] for i in ids])
    got = {r.doc_id: (r.keep_id, r.group_size) for r in document_copies(spark, folder).collect()}
    assert got == {ids[i]: (ids[e[0]], e[1]) for i, e in expected.items()}
