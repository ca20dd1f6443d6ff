import re
from collections import Counter

import pytest

from riskloom.llm.mixing import apportion, document_mix, mix_sources
from tests.llm.rows import documents, odd_texts


def targets(sizes, share=1.5, most=2.0):
    """Share the excess again and again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    out, free, rest = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if rest * weight[s] / total >= most * sizes[s]}
        if not over:
            return out | {s: rest * weight[s] / total for s in free}
        for s in over:
            out[s] = most * sizes[s]
        free -= over
        rest -= sum(out[s] for s in over)
    return out


def check(docs, got, tolerance):
    rows = {r.doc_id: r for r in docs.collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in rows.items()}
    of = Counter()
    for i, n in size.items():
        of[rows[i].source] += n
    want, taken = targets(of), Counter()
    assert len(got) == len(rows)
    for r in got:
        source = rows[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], of[source])
        assert r.target == pytest.approx(want[source]) and 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    for s, t in want.items():
        assert abs(taken[s] - t) <= tolerance, s


def test_takes_the_targets(spark):
    texts = odd_texts() + ["a b c d e f g"] * 300
    sources = [None, "b", "b", "c", "c", "d", "a", "a", None, "e"] + ["a", "b", None] * 100
    docs = documents(spark, texts, sources)
    first = mix_sources(docs, shard_words=5000).collect()
    check(docs, first, 200)
    assert sorted(first) == sorted(mix_sources(docs.repartition(5), shard_words=5000).collect())


def test_empty_and_real_tables(spark, data_root):
    assert mix_sources(documents(spark, ["x"]).limit(0)).count() == 0
    check(spark.read.parquet(f"{data_root}/odd/documents.parquet"), document_mix(spark, f"{data_root}/odd").collect(), 20)


def test_highest_quotients(spark):
    votes = [53, 24, 23, 0, 1]
    df = spark.createDataFrame(list(enumerate(votes)), "id int, v long")
    from pyspark.sql import functions as F

    for seats in (0, 1, 7, 50):
        quotients = sorted(((-v / (2 * k + 1), i) for i, v in enumerate(votes) if v for k in range(60)))[:seats]
        got = {r.id: r.seats for r in apportion(df, "v", F.lit(seats), []).collect()}
        assert got == {i: sum(q[1] == i for q in quotients) for i in range(5)}
