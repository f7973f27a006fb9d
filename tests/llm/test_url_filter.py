"""Url rules against trying every rule in turn."""

from __future__ import annotations

import numpy as np

from panelwave.llm.url_filter import RuleTable, filter_urls, pack_rules

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "org/a")]
URLS = [
    None, "", "no scheme", "http://", "http://com", "http://com/", "https://EXAMPLE.com/en/1?x=://b/", "http://www.example.com/en/",
    "http://a.www.example.com/en", "http://notexample.com/en/", "ftp://x.net/es/#top", "http://x.net/es", "http://x.org/ab\ncd", "://x.org/a",
    "http://x.net?/es/", "http://ÄB.com/", "http://x.com//en/", "http://.com/",
]


def expected(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for verdict, rule in RULES:
        name, slash, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_urls_get_the_longest_rule_that_fits(spark):
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(URLS)], "page_id long, url string, host string, rule string")
    for r in filter_urls(pages, RULES).collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == expected(URLS[r["page_id"]]), URLS[r["page_id"]]
    assert filter_urls(pages.limit(0), RULES).count() == 0
    assert filter_urls(pages, []).filter("verdict != 'allow' or rule is not null").count() == 0


def test_strings_with_one_digest_are_told_apart(tmp_path):
    """A digest that is shared by two strings only counts for the one that is stored."""
    path = tmp_path / "rules.bin"
    path.write_bytes(pack_rules([("block", "a.com/"), ("allow", "b.com/")]))
    table = RuleTable(str(path))
    wrong = int(np.flatnonzero([table.entry(k)[0] == "b.com/" for k in range(2)])[0])
    table.keys = np.sort(np.repeat(table.keys[1 - wrong], 2))  # as if both had collided
    assert list(table.judge(["a.com", "c.com"], ["/", "/"])) == [("a.com/", "block"), None]
