import random

from pyspark.sql import functions as F

from ovenbook.llm.url_lists import flag_blocked_captures, build_validity_intervals
from ovenbook.sources.literals import create_literal_df
from tests.compare import assert_same_rows

# All addresses, credentials and lists in this module are synthetic test data.


def build_intervals_df(spark, entries):
    df = create_literal_df(
        spark, entries, "list_name string, pattern string, action string, second bigint"
    )
    return build_validity_intervals(
        df.withColumn("effective_at", F.timestamp_seconds("second"))
    )


def create_captures_df(spark, captures):
    df = create_literal_df(spark, captures, "url string, second bigint")
    return df.withColumns(
        {
            "fetched_at": F.timestamp_seconds("second"),
            "pattern": F.lit(1),
            "cell": F.lit(1),
        }
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "HTTP://Bad.example./", "block", 10),
        ("spam", "bad.example", "block", 20),
        ("spam", "bad.example", "remove", 30),
        ("spam", "bad.example", "remove", 35),
        *[
            ("spam", "bad.example", action, 40)
            for action in ("remove", "block", "block", "allow")
        ],
        ("spam", "bad.example", "allow", 50),
        ("other", "bad.example", "remove", 15),
        *[
            (None, "a", "block", 1),
            ("x", None, "block", 1),
            ("x", "/", "block", 1),
            ("x", "a", "ban", 1),
        ],
        *[("x", "a", None, 1), ("x", "a", "block", None)],
    ]
    actual_df = build_intervals_df(spark, entries).select(
        "pattern", "action", *map(F.unix_seconds, ("valid_from", "valid_to"))
    )
    expected = [("block", 10, 30), ("block", 40, 50), ("allow", 50, None)]
    assert_same_rows(actual_df, [("bad.example", *interval) for interval in expected])


def test_patterns_match_by_url_and_validity_interval(spark):
    entries = [
        ("spam", "bad.example", "block", 10),
        ("spam", "bad.example", "remove", 30),
        ("reviewed", "bad.example/a b", "allow", 20),
        ("spam", "2.1", "block", 0),
        ("spam", "[2001:db8::1]", "block", -5),
    ]
    expected = [
        *[("https://bad.example", ts, 10 <= ts < 30) for ts in (9, 10, 10, 29, 30)],
        ("HTTPS://user:secret@www.BAD.example:8443/x?y=/z#top", 15, True),
        ("https://bad.example@good.example/bad.example", 15, False),
        ("https://notbad.example/", 15, False),
        ("https://bad.example//a%20b/page", 19, True),
        ("https://bad.example//a%20b/page", 20, False),
        ("https://bad.example/a%20bc/%zz", 20, True),
        ("http://192.0.2.1/", 15, False),
        ("http://[2001:DB8::1]:80/", -1, True),
        (f"http://{'a.' * 3000}bad.example{'/b' * 3000}", 15, True),
        *[(None, 15, False), ("", 15, False), ("https://bad.example", None, False)],
    ]
    flagged_df = flag_blocked_captures(
        create_captures_df(spark, [row[:2] for row in expected]),
        build_intervals_df(spark, entries),
    )
    assert_same_rows(flagged_df.select("url", "second", "blocked"), expected)


def test_skewed_host_with_many_updates_matches_changelog_replay(spark, as_if_large):
    rng = random.Random(1)
    patterns_by_specificity = ["hot.example", "hot.example/news", "www.hot.example"]
    timestamps = rng.sample(range(200), 100) + rng.sample(range(200, 10**8), 200)
    options = "ab", patterns_by_specificity, ["block", "allow", "remove"]
    entries = [(*map(rng.choice, options), ts) for ts in timestamps]
    changelog = sorted(entries, key=lambda entry: entry[3])
    captures = [
        ("http://www.hot.example/news/1", ts + offset)
        for ts in timestamps
        for offset in (-1, 0, 5000)
    ]

    def get_decision_as_of(ts):
        state = {
            (pattern, name): action
            for name, pattern, action, effective_at in changelog
            if effective_at <= ts
        }
        active = [
            (patterns_by_specificity.index(pattern), action == "block", name, pattern)
            for (pattern, name), action in state.items()
            if action != "remove"
        ]
        return max(active, default=(0, False, None, None))[1:]

    flagged_df = flag_blocked_captures(
        create_captures_df(spark, captures), build_intervals_df(spark, entries)
    )
    expected = [(ts, *get_decision_as_of(ts)) for _, ts in captures]
    assert_same_rows(
        flagged_df.select("second", "blocked", "list_name", "pattern"), expected
    )


def test_handles_empty_lists_and_empty_captures(spark):
    intervals = build_intervals_df(spark, [])
    assert flag_blocked_captures(
        create_captures_df(spark, [("a.example", 1)]), intervals
    ).select("blocked").collect() == [(False,)]
    assert flag_blocked_captures(create_captures_df(spark, []), intervals).count() == 0
