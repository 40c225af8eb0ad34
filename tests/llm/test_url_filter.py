from skyframe.llm.url_filter import judged_urls


def test_rules_and_terms(spark):
    expected = {
        "http://Example.COM/en/a?x#y": ("example.com", "/en/a", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://site.com": ("site.com", "", None, "allow"),
        "https://x.net/fr/z": ("x.net", "/fr/z", "net/fr/", "block"),
        "https://x.org/porn": ("x.org", "/porn", None, "block"),
        "https://x.org/essex-sex": ("x.org", "/essex-sex", None, "allow"),
        "https://x.org/sex/sex": ("x.org", "/sex/sex", None, "allow"),
        "https://x.org/sex/casino": ("x.org", "/sex/casino", None, "block"),
        "no url": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = list(expected) + ["http://x.org/" + "a" * 1_000_000]
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)], "page_id int, url string, host string")
    found = {urls[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages).collect()}
    assert {url: found[url] for url in expected} == expected and len(found) == len(urls)
    assert judged_urls(pages.limit(0)).count() == 0
