"""Captures are judged by the list as it stood when they were fetched."""

from __future__ import annotations

import random

from tickmove.llm import url_filter

# made up for the test
ENTRIES = [("example.net", "block", 10), ("example.net", "remove", 20), ("example.net", "block", 30), ("good.example.net", "allow", 5),
           ("a.org/ads", "block", 1), ("Example.org", "block", 3), ("example.org", "allow", 3), (None, "block", 1), ("x.org", "block", None)]


def judge(spark, rows, entries=ENTRIES):
    captures = spark.createDataFrame(rows, "page_id int, url string, fetched_at int, name string")
    return url_filter.judged(captures, spark.createDataFrame(entries, "name string, verdict string, at int"))


def test_verdicts_follow_the_dates(spark):
    rows = [("http://www.example.net/x", t) for t in (9, 10, 19, 20, 30)] + [
        ("http://good.example.net:80/", 12), ("https://A.org/ads/1", 2), ("https://a.org/adsense", 2), ("http://example.org", 3),
        (None, 12), ("http://example.net", None), ("no url", 12), ("http://[bad", 12), ("", 12), ("http://notexample.net/", 12)]
    got = judge(spark, [(i, u, t, "n") for i, (u, t) in enumerate(rows)] + [(1, *rows[1], "n")]).collect()
    assert len(got) == len(rows) + 1 and got[0].asDict().keys() == {"page_id", "url", "fetched_at", "name", "listed_as", "blocked"}
    assert sorted(r.page_id for r in got if r.blocked) == [1, 1, 2, 4, 6, 8]
    assert {r.listed_as for r in got if r.page_id == 5} == {"good.example.net"}
    assert judge(spark, []).count() == 0 and judge(spark, [(1, *rows[1], "n")], []).first().blocked is False


def test_paths_of_any_depth_and_of_parent_domains(spark):
    entries = [("example.org/a/b", "block", 1), ("example.org/bad", "block", 1), ("example.org/a/b/fine", "allow", 1)]
    urls = ["http://example.org/a/b", "http://example.org/A/b/c/d?q=/x", "http://www.example.org/bad/x", "http://x.www.example.org/a/b/",
            "http://example.org/a", "http://example.org/a/bc", "http://example.org/a/b/fine/x", "http://example.org/x/bad", "http://org/bad"]
    got = judge(spark, [(i, url, 2, None) for i, url in enumerate(urls)], entries).collect()
    assert sorted(r.page_id for r in got if r.blocked) == [0, 1, 2, 3]


def test_odd_urls_of_a_blocked_domain(spark):
    """URLs made up for the test, which a strict parser refuses but a browser opens."""
    urls = ["http://bad.com/a|b", "http://bad.com/a b", "http://bad.com/%zz", "http://bad.com/?q={1}", "http://x_y.bad.com/", "http://bad.com./", "//bad.com",
            "HTTPS://user:pw@BAD.com:8080/x", "http:\\\\bad.com\\x", "http://listed.org/dir/p", "http://listed.org/dir", "http://listed.org/dirt"]
    captures = spark.createDataFrame([(i, url, 2) for i, url in enumerate(urls)], "_entry int, url string, fetched_at int")
    entries = spark.createDataFrame([("bad.com", "block", 1), ("Listed.org./dir/", "block", 1)], "name string, verdict string, at int")
    assert {r._entry for r in url_filter.judged(captures, entries).collect() if not r.blocked} == {11}


def test_against_a_replay(spark):
    rng = random.Random(4)
    names = ["a.com", "b.a.com", "c.b.a.com", "d.com"]
    entries = [(rng.choice(names), rng.choice(["block", "allow", "remove"]), t) for t in range(1, 60)]
    rows = [(i, f"http://{rng.choice(names)}/", rng.randrange(65), None) for i in range(200)]
    for row in judge(spark, rows, entries).collect():
        state = {name: verdict for name, verdict, at in entries if at <= row.fetched_at}
        host = row.url[7:-1]
        open_ = [n for n in names if (host == n or host.endswith("." + n)) and state.get(n, "remove") != "remove"]
        assert row.blocked == (bool(open_) and state[max(open_, key=len)] == "block")
