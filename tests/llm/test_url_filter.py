"""Page verdicts against plain Python, on addresses and links made up for these tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from quarry.llm.url_filter import DAMPING, PAGE_UNITS, ROUNDS, RULES, judge_pages, propagate

SCHEMA = "page_id long, url string, html string, host string, verdict string"
URLS = [
    None, "", "no scheme", "http://", "https://A.Example.ORG/es/1?x=/fr/", "https://example.org/en/12", "https://example.org/en/2",
    "http://example.org/es", "http://notexample.org/es/5", "http://x.com/fr/1#top", "http://x.com/de/", "http://x.com/en/", "http://com/de/9",
    "http://x.com?u=http://y.org/", "http://org/", "http://org", "ftp://É.Org/Straße", "http://x.com:80/fr/", "a://b://c.org/", "http://.org/x",
    "http://" + "a." * 400 + "org/es/", "http://" + "b" * 300 + ".org/x", "http://bad.net/", "http://good.net/a", "http://fan.net/a", "http://x.com/de/\n/fr/",
]
HTML = {
    22: '<a href="http://x.com/de/1">a</a> <a HREF=//x.com/2>b</a>', 9: "<a href='https://GOOD.net/z'>c</a> href=/local",
    23: '<img src="//fan.net"><a href="http://good.net">self</a>', 5: '<a href="http://good.net/">', 3: None,
}


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match("[^/?#]*", rest)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), re.match("[^?#]*", rest[len(host):])[0]


def stated(host, path):
    fits = [(len(rule), rule, verdict) for verdict, rule in RULES for domain, _, start in [rule.partition("/")]
            if ("." + host).endswith("." + domain) and path.startswith("/" + start)]
    return max(fits)[1:] if fits and host else (None, None)


def flow(links, seeds):
    """Amounts that reach each host, by plain loops over all links."""
    totals, reached, moving = Counter(), Counter(seeds), seeds
    for (source, _), n in links.items():
        totals[source] += n
    for _ in range(ROUNDS):
        after = Counter()
        for (source, target), n in links.items():
            after[target] += int(moving.get(source, 0) * (n / totals[source]) * DAMPING)
        moving = after
        reached.update(after)
    return reached


def test_rules_and_hosts_equal_plain_loops(spark):
    rows = [(k, u, HTML.get(k, ""), "clash", "clash") for k, u in enumerate(URLS)] + [(5, URLS[5], HTML[5], None, None)]
    got = judge_pages(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(RULES, "verdict string, rule string")).collect()
    seeds, links = defaultdict(Counter), Counter()
    for _, url, html, *_ in rows:
        host, path = parts(url)
        seeds[stated(host, path)[1]][host] += PAGE_UNITS
        for target in re.findall(r"(?i)(?:href|src)=[\"']?(?:https?:)?//([^/\"' >]+)", html or ""):
            if target.lower() != host:
                links[host, target.lower()] += 1
    trust = flow(links, seeds["allow"])
    distrust = flow(Counter({(b, a): n for (a, b), n in links.items()}), seeds["block"])
    assert trust["fan.net"] and distrust["bad.net"]
    want = []
    for page, url, *_ in rows:
        host, path = parts(url)
        rule, verdict = stated(host, path)
        blocked = distrust[host] and distrust[host] >= 0.5 * (trust[host] + distrust[host])
        want.append((page, host, path, rule, verdict or ("block" if blocked else "allow")))
    assert sorted(tuple(r)[:5] for r in got) == sorted(want, key=lambda r: r[0])
    verdicts = {r["page_id"]: r["verdict"] for r in got}
    assert (verdicts[22], verdicts[23], verdicts[24]) == ("block", "allow", "allow")


def test_amounts_on_a_cycle_with_a_hub(spark):
    links = {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 2, ("c", "a"): 5} | {("hub", f"h{k}"): 1 for k in range(50)} | {("c", "hub"): 2}
    frame = spark.createDataFrame([(*k, n) for k, n in links.items()], "source string, target string, links long")
    seeds = spark.createDataFrame([("a", 10**9, 0), ("h7", 0, 10**9)], "host string, trust long, distrust long")
    got = {r["host"]: (r["trust"], r["distrust"]) for r in propagate(frame, seeds).collect()}
    trust, distrust = flow(links, {"a": 10**9}), flow({(b, a): n for (a, b), n in links.items()}, {"h7": 10**9})
    assert got == {h: (trust[h], distrust[h]) for h in trust | distrust if trust[h] or distrust[h]}


def test_no_pages(spark):
    rules = spark.createDataFrame(RULES, "verdict string, rule string")
    assert judge_pages(spark.createDataFrame([], SCHEMA), rules).collect() == []
