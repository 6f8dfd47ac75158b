from __future__ import annotations

from datetime import datetime

from labelfold.llm.url_filters import filter_captures


def day(number: int) -> datetime:
    return datetime(2024, 1, number)


ENTRIES = [
    ("spam", "Example.org", True, day(5)), ("spam", "example.org", False, day(10)), ("spam", "example.org", True, day(20)),
    ("adult", "site.net/Forum/", True, day(3)), ("adult", "sub.example.org", True, day(6)), ("adult", None, True, day(1)),
    ("spam", "both.com", False, day(4)), ("spam", "both.com", True, day(4)), ("spam", "late.com", True, None),
]


def test_entries_in_force_at_fetch_time(spark):
    captures = [
        (1, "http://example.org/a", day(4), None), (2, "https://user@EXAMPLE.org:80?x=1", day(5), None),
        (3, "http://www.example.org/", day(10), None), (4, "http://a.sub.example.org/", day(7), "sub.example.org"),
        (5, "http://example.org/", day(25), None), (6, "http://site.net/Forum/x", day(4), None), (7, "http://site.net/Forums", day(4), None),
        (8, "http://notexample.org/", day(7), None), (9, None, day(7), None), (10, "no url", day(7), None),
        (11, "http://both.com", day(9), None), (12, "http://example.org/", None, None), (12, "http://late.com/", day(9), None),
        (2, "https://user@EXAMPLE.org:80?x=1", day(5), None),
    ]
    schema = "page_id long, url string, fetched_at timestamp, pattern string"
    log = spark.createDataFrame(ENTRIES, "list_name string, pattern string, listed boolean, changed_at timestamp")
    rows = filter_captures(spark.createDataFrame(captures, schema), log).collect()
    assert len(rows) == len(captures)
    assert sorted(r.page_id for r in rows if r.blocked) == [2, 2, 4, 5, 6, 11]
    best = next(r for r in rows if r.page_id == 4)
    assert (best.matched_pattern, best.matched_list, best.listed_since, best.n_matches) == ("sub.example.org", "adult", day(6), 2)
    assert not any(r.blocked for r in filter_captures(spark.createDataFrame(captures, schema), log.where("false")).collect())
    assert filter_captures(spark.createDataFrame([], schema), log).count() == 0
