"""URL rules and trust over links between hosts."""

import math

from marquee.llm.host_trust import UrlRule, judge_urls

RULES = (UrlRule("good.org/", True), UrlRule("bad.org/", False), UrlRule("sub.bad.org/ok/", True))


def test_verdicts(spark):
    link = '<a href="https://{}/x">'.format
    rows = [
        (1, "http://www.GOOD.org/a?x#y", link("friend.net")), (2, "https://bad.org", None), (3, "https://bad.org/x", ""),
        (4, "https://sub.bad.org/ok/1", ""), (5, "https://farm.net/1", link("bad.org") * 3), (6, "https://friend.net/", ""),
        (7, None, link("bad.org")), (8, "no address", ""), (9, "https://notbad.org/", ""), (6, "https://friend.net/", ""),
    ]
    pages = spark.createDataFrame([(*r, "clash", 1) for r in rows], "page_id long, url string, html string, host string, pages int")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert judge_urls(pages, RULES).count() == len(rows)
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("www.good.org", "/a", "good.org/", "allow")
    assert (found[2].path, found[2].rule) == ("", None)
    assert (found[3].verdict, found[4].verdict, found[4].rule) == ("block", "allow", "sub.bad.org/ok/")
    assert found[5].rule is None and found[5].verdict == "block" and math.isclose(found[5].distrust, 0.85)
    assert found[6].verdict == "allow" and math.isclose(found[6].trust, 0.85)
    assert all((found[i].host, found[i].path, found[i].verdict) == ("", "", "allow") for i in (7, 8))
    assert found[9].rule is None and found[9].verdict == "allow"
    assert judge_urls(pages.limit(0), RULES).isEmpty()
