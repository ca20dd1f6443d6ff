import hashlib
import random
from fractions import Fraction

from riskloom.llm.periodic_runs import periodic_runs, run_report
from tests.llm.rows import documents, odd_texts


def brute(text):
    """All runs, from comparing each word with those that follow it at every distance."""
    words, out = (text or "").encode().split(), []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if len(part) >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                out.append((i, len(part), q))
            i = j + 1
    out.sort(key=lambda r: (r[0], r[2]))
    gone = {k for s, n, q in out for k in range(s + q, s + n)}
    return out, " ".join(w.decode() for k, w in enumerate(words) if k not in gone)


def test_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [t for t in odd_texts() if len(t or "") < 60_000]
    texts += ["a " * n for n in (3, 5, 6, 40)] + ["a b " * 4, "a b " * 3 + "a", "a b\t" * 3 + "a b a", "a a a a a b " * 5, "x " * 7 + "y " * 7 + "x " * 7]
    for _ in range(150):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcdef") for _ in range(rng.randrange(90))]
        at, period = rng.randrange(len(words) + 1), rng.randrange(1, 12)
        piece = [rng.choice("abc") for _ in range(period)] * 7
        texts.append(" ".join(words[:at] + piece[:rng.randrange(len(piece))] + words[at:]))
    long = [str(i) for i in range(700)]
    texts.append(" ".join(["start"] + long * 4 + long[:3] + ["end"]))
    rows = periodic_runs(documents(spark, texts)).collect()
    assert len(rows) == len(texts) and sum(bool(r.runs) for r in rows) > 50
    for r in rows:
        runs, collapsed = brute(texts[r.doc_id])
        assert [(x.start, x.length, x.period) for x in r.runs] == runs
        assert r.collapsed == collapsed
    for r in run_report(documents(spark, texts)).collect():
        runs, collapsed = brute(texts[r.doc_id])
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert tuple(r)[1:] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                                hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest())


def test_very_long_null_and_missing_rows(spark):
    docs = documents(spark, ["a b c " * 100_000, None])
    docs = docs.union(docs).selectExpr("cast(null as long) doc_id", "text", "1 as runs")
    got = sorted((len(r.runs), len(r.collapsed)) for r in periodic_runs(docs).collect())
    assert got == [(0, 0), (0, 0), (1, 5), (1, 5)]
    assert periodic_runs(docs.limit(0)).count() == 0
