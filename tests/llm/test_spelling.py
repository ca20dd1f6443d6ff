import random
import re
from collections import Counter

from riskloom.llm.spelling import near_words, spelling_variants, word_counts
from tests.llm.rows import documents, odd_texts


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(counts, ratio=10):
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def vocabulary(rng, n):
    words = {}
    for _ in range(n):
        word = "".join(rng.choices("abcé𝒳", k=rng.randrange(1, 8)))
        words[word] = rng.choice([1, 2, 2, 10, 100, 1000, 20_000])
    return words


def test_matches_brute_force(spark):
    words = vocabulary(random.Random(1), 700) | {"inter" + "ab"[i % 2] * (i % 7) + str(i): i for i in range(90)}
    frame = spark.createDataFrame([(w, n, 7) for w, n in words.items()], "word string, n long, size int").repartition(3)
    expected = brute(words)
    assert sum(e[1] != e[0] and e[0] is not None for e in expected.values()) > 20  # forms that have forms
    assert {r.word: tuple(r)[1:] for r in spelling_variants(frame).collect()} == expected
    # Blocks with more words than an index holds.
    counts = {r.word: (r.n_near, r.near_n) for r in near_words(frame, indexed=8).collect()}
    near = {r.word: (r.n_near, r.near_n) for r in near_words(frame).collect()}
    assert counts == near == {w: (e[3], near[w][1]) for w, e in expected.items() if e[3]}
    assert spelling_variants(frame.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = odd_texts() + ["Seventh SEVENTH sevent éclairs Éclairs éclairs", "x1seventh-éclairs_naïvetés naïvetésā ÷÷÷÷÷÷÷", "÷÷÷÷÷÷÷"] * 2
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 7)
    docs = documents(spark, texts)
    got = {r.word: r.n for r in word_counts(docs.union(docs.limit(0))).collect()}
    assert got == {w: n for w, n in counts.items() if n > 1} and len(got) > 3
