"""URL verdicts, on made-up addresses."""

from brewline.llm.queries import URL_RULES
from brewline.llm.url_filter import judge_urls

CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "net/en/": ("", "", None, "allow"),
    "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
    "http://example.com/x/a.net\n/": ("example.com", "/x/a.net\n/", None, "allow"),
    "http://a.org/fr/://b.net/": ("a.org", "/fr/://b.net/", "org/fr/", "allow"),
    "x://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
}


def test_verdicts(spark):
    rows = [(k, u, "html", "rule") for k, u in enumerate(CASES)] * 2
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string, rule string"), URL_RULES).collect()
    assert {tuple(r) for r in found} == {(k, *c) for k, c in enumerate(CASES.values())}
    assert len(found) == len(rows)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), URL_RULES).collect() == []
    assert [r.verdict for r in judge_urls(pages, [], default="block").collect()] == ["block"]
