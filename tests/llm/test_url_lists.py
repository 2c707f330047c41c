import random
from datetime import datetime

from roadrisk.llm import url_lists


def day(n):
    return datetime(2024, 1, n)


ENTRIES = [
    ("bad.org", "block", day(2)), ("bad.org", "block", day(3)), ("bad.org", "remove", day(10)),
    ("Good.bad.org/News/", "allow", day(4)), ("odd.net", "allow", day(5)), ("odd.net", "block", day(5)),
    (None, "block", day(1)), ("x.org", None, day(1)), ("y.org", "block", None), ("z.org", "other", day(1)),
]
CAPTURES = [
    ("http://bad.org/a", day(1), "unlisted"), ("http://bad.org/a", day(2), "block"),
    ("https://u:p@WWW.bad.org:8080?q=1", day(9), "block"), ("http://bad.org/a", day(10), "unlisted"),
    ("http://good.bad.org/News/today#x", day(6), "allow"), ("http://good.bad.org/Newsletter", day(6), "block"),
    ("//odd.net/", day(6), "block"), ("http://notbad.org", day(5), "unlisted"), (None, day(5), "unlisted"),
    ("", day(5), "unlisted"), ("http://bad.org/a", None, "unlisted"),
]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    entries = spark.createDataFrame(ENTRIES, "pattern string, action string, listed_at timestamp")
    rows = [(k, url, when) for k, (url, when, _) in enumerate(CAPTURES)]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    captures = captures.selectExpr("*", "1 as pattern", "2 as since")
    got = {r.page_id: r.verdict for r in url_lists.check_captures(captures, entries).collect()}
    assert got == {k: verdict for k, (_, _, verdict) in enumerate(CAPTURES)}
    twice = url_lists.check_captures(captures.union(captures), entries)
    assert twice.count() == 2 * len(CAPTURES)
    assert not url_lists.check_captures(captures.limit(0), entries).collect()
    assert url_lists.check_captures(captures, entries.limit(0)).filter("verdict = 'unlisted'").count() == len(CAPTURES)


def plain_verdict(host, steps, when, entries):
    """Latest entry of the most specific pattern that is listed at the time."""
    best = (-1, -1), "unlisted"
    labels = host.split(".")
    for k in range(len(labels)):
        for n in range(len(steps) + 1):
            name = "/".join([".".join(labels[k:]), *steps[:n]])
            past = [(at, ["remove", "allow", "block"].index(action)) for pattern, action, at in entries
                    if pattern == name and at <= when]
            if past and max(past)[1]:
                best = max(best, ((n, len(".".join(labels[k:]))), ["", "allow", "block"][max(past)[1]]))
    return best[1]


def test_verdicts_equal_a_search_through_all_entries(spark):
    rng = random.Random(5)
    hosts = ["com", "a.com", "b.com", "x.a.com", "y.x.a.com", "c.org"]
    entries = [(rng.choice(hosts) + rng.choice(["", "", "/n", "/n/m"]), rng.choice(["block", "allow", "remove"]),
                day(rng.randrange(1, 29))) for _ in range(60)]
    captures = [(k, rng.choice(hosts), rng.choices("nm", k=rng.randrange(4)), day(rng.randrange(1, 30)))
                for k in range(600)]
    got = url_lists.check_captures(
        spark.createDataFrame([(k, "https://" + "/".join([h, *p]), t) for k, h, p, t in captures],
                              "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "pattern string, action string, listed_at timestamp"), parts=3)
    verdicts = {r.page_id: r.verdict for r in got.collect()}
    assert verdicts == {k: plain_verdict(h, p, t, entries) for k, h, p, t in captures}
    assert len(set(verdicts.values())) == 3
