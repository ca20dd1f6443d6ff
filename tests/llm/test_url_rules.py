import re

from riskloom.llm.url_rules import RULES, judge_urls, page_verdicts

ODD = [None, "", "no scheme", "HTTP://A.Example.COM/de/x?q=1", "http://example.com/dex", "http://notexample.com/de/",
       "http://x.net", "http://x.net/", "https://example.net/en/a#b", "https://m.example.net/en/", "http://net/en/",
       "ftp://a.org/fr/?x", "http://É.net/ü?", "x://" + "a." * 3000 + "net/" + "p/" * 3000, "http://x.net/"]


def brute(url, rules):
    m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def check(spark, pages, rules, words):
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = sorted(judge_urls(pages, listed, words=words).collect(), key=str)
    expected = sorted(((r.page_id, *brute(r.url, rules)) for r in pages.collect()), key=str)
    assert sorted(map(tuple, got), key=str) == expected


def test_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(ODD)] + [(3, ODD[3], 1), (None, "http://a.net/", 1)], "page_id long, url string, key int")
    check(spark, pages, RULES, 1 << 20)
    # One filter word lets nearly everything through, so the join has to remove it.
    check(spark, pages, RULES + [("com", "/d", "block"), ("a.example.com", "/", "allow")], 1)


def test_no_rules_and_real_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet")
    listed = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in judge_urls(pages, listed).collect()} == {"allow"}
    got = {r.page_id: tuple(r)[1:] for r in page_verdicts(spark, f"{data_root}/odd").collect()}
    assert got == {r.page_id: brute(r.url, RULES) for r in pages.collect()}
