import random

from speechlink.llm import url_filter

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
CASES = {
    "https://Blog.Example.com/en/1?x=/#y": ("blog.example.com", "/en/1", "example.com/en/", "block"),
    "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://a.net/es": ("a.net", "/es", None, None),
    "http://a.com": ("a.com", "", None, None),
    "x://y?z://q/": ("y", "", None, None),
    "a.com/en/": ("", "", None, None),
    "http://É.NET/es/\nx": ("É.net", "/es/\nx", "net/es/", "block"),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def made_urls(n):
    """Made-up addresses: blocked ones have many digits and parameters."""
    rng = random.Random(2)
    rows = []
    for k in range(n):
        bad = k % 3 == 0
        tail = "".join(rng.choices("0123456789" if bad else "abcdefgh", k=12)) + ("?a=1&b=2&c=3" if bad and k % 2 else "")
        rows.append((k, f"http://{rng.choice(['a', 'b.c'])}.example.org/{tail}", int(bad)))
    return rows


def test_rules_and_parts(spark):
    urls = spark.createDataFrame([(k, u) for k, u in enumerate(CASES)], "page_id long, url string")
    model = url_filter.learn_urls(spark.createDataFrame([], "url string, blocked int"))
    found = {r.page_id: r for r in url_filter.judge_urls(urls, RULES, model).collect()}
    for k, (host, path, rule, verdict) in enumerate(CASES.values()):
        assert (found[k].host, found[k].path, found[k].rule, found[k].verdict) == (host, path, rule, verdict or "allow")
    assert url_filter.judge_urls(urls.limit(0), RULES, model).collect() == []


def test_trees_on_held_out_addresses(spark):
    rows = spark.createDataFrame(made_urls(1500), "page_id long, url string, blocked int")
    model = url_filter.learn_urls(rows.filter("page_id % 4 != 0"), trees=5)
    judged = url_filter.judge_urls(rows.filter("page_id % 4 = 0"), [], model).join(rows, "page_id")
    assert judged.filter("(verdict = 'block') = (blocked = 1)").count() > 0.97 * judged.count()
