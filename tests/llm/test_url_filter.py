from __future__ import annotations

from collections import Counter

from carepath.llm import url_filter
from carepath.llm.storage import stored
from carepath.llm.url_filter import judge_urls

SCHEMA = "host string, page_id long, url string, html string, rule int"
ALLOW, BLOCK = ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]


def judge(spark, rows, allow=ALLOW, block=BLOCK):
    pages = spark.createDataFrame([("x", i, u, h, 1) for i, u, h in rows], SCHEMA)
    out = judge_urls(spark, pages, allow, block)
    assert out.columns == ["page_id", "host", "path", "rule", "verdict"]
    return sorted(map(tuple, out.collect()), key=str)


def test_rules(spark):
    cases = {
        "https://EXAMPLE.org/es/x?y#z": ("example.org", "/es/x", "example.org/es/", "block"),
        "http://a.b.example.org/en/12": ("a.b.example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2#/es/": ("example.org", "/en/2", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
        "https://x.com/fr": ("x.com", "/fr", None, "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "x://É.ORG/a://b/c": ("É.org", "/a", "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    cases["x://É.ORG/a://b/c"] = ("É.org", "/a://b/c", "org/", "allow")
    rows = [(i, url, None) for i, url in enumerate(cases)]
    want = [(i, *found) for i, found in enumerate(cases.values())]
    assert judge(spark, [*rows, rows[0]]) == sorted([*want, want[0]], key=str)
    assert judge(spark, []) == []


def test_links_spread_trust_and_distrust(spark):
    """Compares with a plain computation over a made-up web."""
    link = lambda *hosts: "".join(f'<a class=x HREF="https://{h}/p">x</a><a href="/es/">own</a>' for h in hosts)
    web = {"good.org": ["near.net", "near.net", "mixed.net"], "near.net": ["far.net"], "friend.net": ["bad.evil", "bad.evil"],
           "mixed.net": ["bad.evil", "good.org"], "bad.evil": ["good.org"], "far.net": [], "ring.net": ["friend.net"], "alone.net": []}
    rows = [(i, f"http://{host}/x", link(*to)) for i, (host, to) in enumerate(web.items())]
    got = {r[1]: r[4] for r in judge(spark, rows, ["org/"], ["evil/"])}

    def rank(seed: str, edges: list[tuple[str, str]]) -> Counter:
        out = Counter(a for a, _ in edges)
        score = Counter({seed: 1.0})
        for _ in range(60):
            new = Counter({seed: 0.15})
            for a, b in edges:
                new[b] += 0.85 * score[a] / out[a]
            score = new
        return score

    edges = [(a, b) for a, to in web.items() for b in to]
    trust, distrust = rank("good.org", edges), rank("bad.evil", [(b, a) for a, b in edges])
    assert got == {h: "block" if h == "bad.evil" or h != "good.org" and distrust[h] > trust[h] else "allow" for h in web}
    assert got["friend.net"] == got["ring.net"] == "block" and got["near.net"] == got["far.net"] == "allow"


def test_distrust_spreads_as_far_among_many_seeds(spark):
    """A made-up web with thousands of hosts that rules judge."""
    web = {"a.net": "b.net", "b.net": "c.net", "c.net": "0.evil"} | {f"{i}.{end}": "" for i in range(12_000) for end in ("org", "evil")}
    rows = [(i, f"http://{host}/", f"<a href='http://{to}/'>x</a>" if to else None) for i, (host, to) in enumerate(web.items())]
    assert [r[4] for r in judge(spark, rows, ["org/"], ["evil/"]) if r[1] in ("a.net", "b.net", "c.net")] == ["block"] * 3


def test_unlinked_seeds_change_no_verdict(spark):
    page = "<a href='http://{}/'>x</a>".format
    rows = [(0, "http://both.net/", page("good.org") + page("bad.evil")), (1, "http://good.org/", page("both.net")), (2, "http://bad.evil/", "")]
    for kind in ("org", "evil"):
        more = [(10 + i, f"http://other{i}.{kind}/", "") for i in range(6)]
        found = {r[1]: r[4] for r in judge(spark, rows + more, ["org/"], ["evil/"])}
        assert found["both.net"] == {r[1]: r[4] for r in judge(spark, rows, ["org/"], ["evil/"])}["both.net"]


def test_passes_do_not_grow_with_chains(spark, monkeypatch):
    counts = []
    for length in (80, 400):
        tables = []
        monkeypatch.setattr(url_filter, "stored", lambda s, df, name: tables.append(name) or stored(s, df, name))
        links = spark.createDataFrame([(f"h{i + 1}", f"h{i}", 1) for i in range(length)], "source string, target string, links long")
        seeds = spark.createDataFrame([("h0", "distrust", 1.0)], "host string, kind string, score double")
        url_filter.propagate(spark, links, seeds, precise=0.05)
        counts.append(len(tables))
    assert counts[0] == counts[1] < 25
