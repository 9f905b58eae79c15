import random
import re
from collections import Counter

from marketlake.llm import url_filters
from marketlake.llm.components import connected_components
from marketlake.llm.url_filters import RULES, judge_urls, page_aliases

RULE_SCHEMA = "host string, path string, verdict string"


def test_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    edges += [(1000, 1001 + i) for i in range(200)] + [(2000 + i, 2001 + i) for i in range(60)] + [(5, None), (7, 7)]
    parent = {}
    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        if b not in (None, a):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == sorted((x, root(x)) for x in list(parent))
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def judged(spark, urls, htmls=None):
    rows = [(i, url, (htmls or {}).get(i), "x") for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, verdict string")
    found = judge_urls(pages, spark.createDataFrame(RULES, RULE_SCHEMA), page_aliases(pages))
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}


def test_longest_rule_wins(spark):
    urls = ["http://A.example.ORG/en/12?q#x", "https://example.org/es/", "http://other.org/es/", "http://x.com/de/5", "x.com/de/5",
            None, "http://org", "http://example.org?a/b", "http://x.com/fr/#://", "http://badexample.org/es/1", "http://com/de"]
    found = judged(spark, urls)
    assert [found[i] for i in range(len(urls))] == [
        ("a.example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "/es/", "example.org/es/", "block"),
        ("other.org", "/es/", "org/", "allow"), ("x.com", "/de/5", "com/de/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("org", "", None, "allow"), ("example.org", "", None, "allow"),
        ("x.com", "/fr/", "com/fr/", "allow"), ("badexample.org", "/es/1", "org/", "allow"), ("com", "/de", None, "allow")]


def test_blocks_reach_aliases_but_not_explicitly_allowed_ones(spark):
    urls = ["http://a.net/1", "https://b.net/x/2?p=1&q=2#top", "http://c.net/3", "http://free.org/4", "http://d.net/5", "http://e.net/6"]
    htmls = {0: '<link rel="canonical" href="//shop.com/de/9">',
             1: "<META http-equiv=refresh content=\"0; URL='../y'\"><link href=/up rel='canonical'>",
             2: '<link rel="canonical" href="https://b.net/x/2?p=1&amp;q=2"><link rel="stylesheet" href="http://e.net/6">',
             3: '<link rel="canonical" href="http://a.net/1">',
             4: '<meta http-equiv="refresh" content="5;url=http://b.net/up">'}
    verdicts = {i: v[3] for i, v in judged(spark, urls, htmls).items()}
    assert verdicts == {0: "block", 1: "allow", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}
    htmls[5] = '<link rel=canonical href=http://www.shop.com/de/>'
    htmls[4] += '<link rel=canonical href="http://e.net/6">'
    verdicts = {i: v[3] for i, v in judged(spark, urls, htmls).items()}
    assert verdicts == {0: "block", 1: "block", 2: "block", 3: "allow", 4: "block", 5: "block"}


def _judge_plainly(pages, rules):
    """(page_id, host, path, rule, verdict) by loops over all pages, rules and links."""
    def split(url):
        if url is None or "://" not in url:
            return "", "", None
        host, path, query = re.match(r"([^/?#]*)([^?#]*)(\?[^#]*)?", url.split("://", 1)[1]).groups()
        return host.lower(), path, host.lower() + path + (query or "")

    def rule_of(host, path):
        fitting = [(-len(h + p), verdict, h + p) for h, p, verdict in rules
                   if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return min(fitting)[1:] if fitting else (None, None)

    groups = []
    for _, url, html in pages:
        link = re.search(r'(?:href|url)="?([^"]+)"', html or "")
        if link and split(url)[2] and split(link[1])[2]:
            ends = {split(url)[2], split(link[1])[2]}
            touching = [group for group in groups if group & ends]
            groups = [group for group in groups if not group & ends] + [ends.union(*touching)]
    blocked = {address for group in groups for address in group
               if any(rule_of(*split("http://" + other)[:2])[0] == "block" for other in group)}
    for page_id, url, _ in pages:
        host, path, address = split(url)
        verdict, rule = rule_of(host, path)
        yield page_id, host, path, rule, verdict or ("block" if address in blocked else "allow")


def test_whole_report_matches_loops_over_pages_rules_and_links(spark, tmp_path):
    # Made-up pages, many of which link to each other, are repeated or lack a usable URL.
    chance = random.Random(5)
    hosts = ["example.org", "www.Example.org", "shop.com", "a.shop.com", "misc.net", "notorg", "x.net"]
    urls = [f"https://{host}{path}" for host in hosts for path in ("", "/es/1", "/en/1", "/en/12?q=/es/", "/fr/a", "/de/b#top", "/zz")]
    links = ['<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">']
    pages = [(i, chance.choice(urls), chance.choice(links).format(chance.choice(urls)) if chance.random() < 0.4 else chance.choice([None, "", "<p>"]))
             for i in range(60)]
    pages += [(60, None, None), (61, "no scheme/es/", links[0].format(urls[0])), (62, "://", ""), pages[0], pages[0]]
    schema = "page_id bigint, url string, html string"
    spark.createDataFrame(pages, schema).selectExpr("*", "'x' host", "1 verdict").write.parquet(str(tmp_path / "pages.parquet"))
    got = url_filters.url_report(spark, str(tmp_path)).select("page_id", "host", "path", "rule", "verdict").collect()
    expected = list(_judge_plainly(pages, url_filters.RULES))
    assert Counter(map(tuple, got)) == Counter(expected)
    by_alias = [row for row in expected if row[3] is None and row[4] == "block"]
    assert by_alias and len({row[4] for row in expected}) == 2


def test_report_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert url_filters.url_report(spark, str(tmp_path)).count() == 0
