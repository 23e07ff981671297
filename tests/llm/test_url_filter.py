"""URL parts, rules and template purity on made-up addresses."""

from recoforge.llm import url_filter

RULES = [("block", "shop.net/tag/1"), ("allow", "shop.net/item/"), ("block", "net/x/"), ("allow", "a.net/x/")]


def test_parts_and_rules(spark):
    cases = {
        None: ("", "", None), "": ("", "", None), "no scheme/x/": ("", "", None), "http://": ("", "", None),
        "http://A.NET/x/Y?q#f": ("a.net", "/x/Y", "a.net/x/"), "https://b.a.net/x/": ("b.a.net", "/x/", "a.net/x/"),
        "ftp://ba.net/x/1": ("ba.net", "/x/1", "net/x/"), "x://net?://q/x/": ("net", "", None), "x://net#/x/": ("net", "", None),
        "a://b://c/x/": ("b:", "//c/x/", None), "h://É.net/X/": ("É.net", "/X/", None),
    }
    pages = spark.createDataFrame([(u, 1) for u in cases] + [("http://", 1)], "url string, host int")
    found = url_filter.judge(pages, RULES).collect()
    assert len(found) == len(cases) + 1
    for r in found:
        assert (r.host, r.path, r.rule) == cases[r.url]
        assert r.verdict == ("block" if r.rule == "net/x/" else "allow")
    assert url_filter.judge(pages.limit(0), RULES).count() == 0


def test_unlabelled_urls_follow_their_template(spark):
    urls = [f"http://shop.net/tag/{i}" for i in range(100, 230)] + [f"http://shop.net/item/{i}" for i in range(50)]
    urls += [f"http://shop.net/user/{a}{b}/page" for a in "abcdefghij" for b in "klmnopqrst"] + ["http://shop.net/about"] * 3
    found = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), RULES).collect()
    by = {r.path: r for r in found}
    assert by["/tag/105"].rule and by["/tag/205"].rule is None
    assert by["/tag/205"].verdict == "block" and by["/tag/205"].template == "/tag/*"
    assert by["/user/ak/page"].template == "/user/*/page" and by["/user/ak/page"].verdict == "allow"
    assert by["/about"].verdict == "allow" and by["/item/3"].verdict == "allow"
    assert len(found) == len(urls)


def test_many_segments_do_not_inherit_the_record_of_blocked_ones(spark):
    names = [f"{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]
    urls = [f"http://news.net/{name}/{i}" for name in ["x", *names] for i in range(20)]
    found = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), RULES).collect()
    assert len(found) == len(urls)
    for r in found:
        assert r.verdict == ("block" if r.path.startswith("/x/") else "allow")
        assert r.template == ("/x/*" if r.path.startswith("/x/") else "/*/*")
