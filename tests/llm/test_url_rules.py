from ledgerwatch.llm import url_rules

URLS = [
    ("https://A.Example.NET/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/de/2#t", "example.net", "/de/2", "net/", "block"),
    ("http://notexample.com/de/2", "notexample.com", "/de/2", None, "allow"),
    ("http://www.example.com/de/2", "www.example.com", "/de/2", "example.com/de/", "block"),
    ("http://example.org/fr/", "example.org", "/fr/", "org/fr/", "allow"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("//example.net/en/", "", "", None, "allow"),
    ("http://h?u=x://example.net/", "h", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_listed_rules(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    labels = spark.createDataFrame([], "page_id long, bad boolean")
    rows = {r.page_id: r for r in url_rules.judge_urls(pages, labels).collect()}
    for i, (url, *want) in enumerate(URLS):
        assert [rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict] == want, url


def test_mined_combination_blocks(spark):
    urls = [(i, f"http://{'ads' if i % 4 == 0 else 'news'}.site{i % 3}.test/{'promo' if i % 2 == 0 else 'text'}/{i}") for i in range(240)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 4 == 0) for i in range(0, 120)], "page_id long, bad boolean")
    rows = url_rules.judge_urls(pages, labels, min_pages=20, min_confidence=0.9).collect()
    assert len(rows) == 240
    assert all((r.verdict == "block") == (r.page_id % 4 == 0) for r in rows)


def test_repeated_pages_keep_their_verdict(spark):
    urls = [(i, f"http://{'ads' if i % 4 == 0 else 'news'}.test/{i}") for i in range(200)]
    pages = spark.createDataFrame(urls + urls[150:] * 2, "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 4 == 0) for i in range(120)], "page_id long, bad boolean")
    rows = url_rules.judge_urls(pages, labels).collect()
    assert len(rows) == 300 and all((r.verdict == "block") == (r.page_id % 4 == 0) for r in rows)


def test_only_the_shortest_combinations_are_rules(spark):
    rows = [(["a", "b"], True)] * 30 + [(["a", "c"], False)] * 30 + [(["d", "e"], True)] * 19
    rules = url_rules.mine_block_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean"))
    assert [r.tokens for r in rules.collect()] == [["b"]]


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judge_urls(pages, spark.createDataFrame([], "page_id long, bad boolean")).count() == 0
