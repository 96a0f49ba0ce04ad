import re

from quarry.llm import url_filter

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def brute(url, rules):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1], match[2]) if match else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    best = None
    for rule, verdict in rules:
        domain, _, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            best = max(best or ("", ""), (rule, verdict), key=lambda r: len(r[0]))
    return (host, path, *(best or (None, "allow")))


def test_the_longest_fitting_rule_wins(spark):
    urls = [
        None, "", "no scheme", "http://", "http://org", "http://org/", "HTTP://A.Example.ORG/es/x?q=://b/#c", "x://example.org/en/12#a",
        "http://example.org/en/2", "http://notexample.org/es/", "https://a.b.com/fr/1", "https://com/de/", "https://a.com/DE/",
        "http://a.com?x/de/", "http://É.com/fr/\nx", "http://..org//", "http://a://b.org/es/", "http://x.org/" + "y" * 3000,
    ] * 2
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    found = [tuple(r) for r in judged.orderBy("page_id").select("host", "path", "rule", "verdict").collect()]
    assert found == [brute(u, RULES) for u in urls]


def test_a_cascade_is_exact_for_every_key_of_its_universe(spark):
    universe = spark.range(30_000).selectExpr("concat('key', id) as key")
    listed = spark.range(0, 30_000, 13).selectExpr("concat('key', id) as key")
    levels = url_filter.build_cascade(listed, universe)
    rows = universe.select("key", *url_filter.hashed(universe["key"])).toPandas()
    found = url_filter.is_listed(levels, *(rows[c].to_numpy().view("uint64") for c in ("first", "second")))
    assert len(levels) > 2
    assert set(rows["key"][found]) == {f"key{i}" for i in range(0, 30_000, 13)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert [tuple(r) for r in url_filter.judge_urls(pages, none).select("rule", "verdict").collect()] == [(None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), spark.createDataFrame(RULES, "rule string, verdict string")).count() == 0
