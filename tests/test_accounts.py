"""Account networks and histories on small frames with a known answer."""

import random

from riskloom.operators.accounts import account_history, connected


def brute_groups(links):
    group = {a: a for link in links for a in link}

    def top(a):
        while group[a] != a:
            a = group[a]
        return a

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        group[high] = low
    return {a: top(a) for a in group}


def test_long_chain_hub_and_strangers(spark):
    rng = random.Random(8)
    chain = [(f"c{i:05}", f"c{i + 1:05}") for i in range(3000)]  # in order of names, the slow case for passing on the smallest
    hub = [("hub", f"h{i}") for i in range(5000)]
    loose = [(f"x{rng.randrange(900)}", f"x{rng.randrange(900)}") for _ in range(500)] + [("self", "self")]
    links = chain + hub + loose
    rng.shuffle(links)
    got = {r.account: r.group for r in connected(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == brute_groups(links)
    assert connected(spark.createDataFrame([], "a string, b string")).count() == 0


def test_history_counts_each_sender_once_and_never_its_own_step(spark):
    rows = [("a", "z", 1, 5.0), ("a", "z", 1, None), ("a", "z", 3, 1.25), ("b", "z", 3, 1.0), ("z", "b", 4, 2.0), ("c", "z", 5, 1.0), ("a", "z", 30, 1.0)]
    df = spark.createDataFrame(rows, "nameOrig string, nameDest string, step int, amount double")
    got = {(r.account, r.step): tuple(r)[2:] for r in account_history(df, steps=3).collect()}
    assert got["z", 3] == (2, 5, 1, 0, 0, 1)
    assert got["z", 5] == (2, 2.25, 2, 1, 2, 4)
    assert got["z", 30] == (0, 0, 0, 0, 0, 5)
    assert got["b", 4] == (0, 0, 0, 1, 1, 3)
