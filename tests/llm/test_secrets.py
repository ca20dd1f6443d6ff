"""All credentials here are made up for the tests."""

import hashlib
import re

from riskloom.llm.secrets import document_secrets, find_secrets
from tests.llm.rows import documents, odd_texts

RULES = [("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
         ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]


def brute(text):
    found = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, rule, group, least) in enumerate(RULES)
             for m in re.finditer(rule, text or "", re.ASCII) if len(m[group]) >= least]
    counts = [sum(f[1] == k for f in found) for k in range(3)]
    return (*counts, hashlib.sha256(",".join(f[2] for f in sorted(found)).encode()).hexdigest()), [f[2] for f in sorted(found)]


LIVE, COPIED = "Zq8rT2mLx0Wv5NcB7yKd", "ExampleExample123Key"
TEXTS = [f"x {LIVE} y", f"a {COPIED}", f"b {COPIED} {COPIED}", 'é Token = "abcdefgh" tokEn:short', "AKIA" + "A" * 11, "AKIA" + "B" * 12 + "AKIA",
         "f" * 31 + "g" + "0" * 64, "token=secret:abcdefghij", "secret=" + "ab12" * 10, "toKen=abcdefghij"]


def test_base_spans_and_ownership(spark):
    texts = odd_texts() + TEXTS * 2 + [f"{i} {COPIED}" for i in range(10)]
    sources = [None] * 10 + ["o1", "o1", "o2", "o3", "o3", "o3", "o3", "o3", "o3", "o3"] * 2 + ["o3"] * 10
    got = {r.doc_id: r for r in find_secrets(documents(spark, texts, sources)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        counts, spans = brute(text)
        assert tuple(got[i])[1:5] == counts
        assert [s for s in got[i].spans.split(",") if s and not s.startswith("key")] == spans
    assert got[10].spans == got[20].spans == "key:2:22" and got[10].n_live == 1
    assert got[11].spans == "" and got[12].n_copied == 2


def test_only_widely_copied_values_are_examples(spark):
    """A key in a document copied to many owners, or in many texts of two owners, stays live."""
    texts = [f"x {LIVE} y"] * 12 + [f"{i} {LIVE[::-1]}" for i in range(12)] + [f"{i} {COPIED}" for i in range(12)]
    sources = [f"o{i}" for i in range(12)] + ["o1", "o2"] * 6 + ["o1", "o2", "o3"] * 4
    got = {r.doc_id: (r.n_live, r.n_copied, r.spans != "") for r in find_secrets(documents(spark, texts, sources)).collect()}
    assert got == {i: (1, 0, True) if i < 24 else (0, 1, False) for i in range(36)}


def test_empty_and_real_tables(spark, data_root):
    assert find_secrets(documents(spark, ["x"]).limit(0)).count() == 0
    folder = f"{data_root}/odd"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {r.doc_id: tuple(r)[1:5] for r in document_secrets(spark, folder).collect()} == {i: brute(t)[0] for i, t in docs.items()}
